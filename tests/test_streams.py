"""Streams over many small batches, stopped once on the way, against the batch jobs over the whole table."""

import pytest
from pyspark.errors import StreamingQueryException

from sessionflow.plans import views as V
from sessionflow.sources.tables import read_table
from sessionflow.streaming import views as S
from tests.helpers import assert_same, rows_of_spark

FILES = 9


@pytest.fixture(scope="module")
def arriving(spark, odd, tmp_path_factory):
    """The view log in small files, rows of a session and of a day spread over all of them."""
    path = str(tmp_path_factory.mktemp("arriving") / "views")
    read_table(spark, odd, "view_log").repartition(FILES).write.parquet(path)
    return path


def run_with_a_stop(monkeypatch, run, lost: str):
    """Run a stream that fails in its sixth batch before it writes to a folder named ``lost``, and run it again."""
    write = S.write_batch

    def stop_before_write(rows, path, batch_id):
        if batch_id == 5 and path.endswith(lost):
            raise RuntimeError("stopped for the test")
        write(rows, path, batch_id)

    monkeypatch.setattr(S, "write_batch", stop_before_write)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.undo()
    return run()


@pytest.mark.parametrize(
    "stream, lost, sql",
    [
        (S.run_view_interactions, "table", S.INTERACTIONS_SQL), (S.run_daily_item_popularity, "table", S.DAILY_SQL),
        (S.run_item_pair_counts, "pairs", V.TRANSITION_PROBABILITIES_SQL), (S.run_item_pair_counts, "incidence", V.TRANSITION_PROBABILITIES_SQL),
    ],
)
def test_batches_add_up(spark, odd, arriving, tmp_path, monkeypatch, stream, lost, sql):
    run = lambda: stream(spark, arriving, str(tmp_path / "table"), str(tmp_path / "log"), max_files=1)
    assert_same(run_with_a_stop(monkeypatch, run, lost), odd, sql)
    assert len(list(tmp_path.glob("table/**/batch=*"))) % (FILES + 1) == 0
    assert_same(run(), odd, sql)  # nothing new has arrived


def test_pair_graph_follows_the_window(spark, odd, arriving, tmp_path, monkeypatch):
    run = lambda: S.run_pair_graph_window(spark, arriving, str(tmp_path / "table"), str(tmp_path / "log"), max_files=1)
    got, want = run_with_a_stop(monkeypatch, run, "interactions"), V.build_item_pair_graph(spark, odd)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_a_pair_is_stored_once_for_both_orders(spark, odd, arriving, tmp_path):
    S.run_item_pair_counts(spark, arriving, str(tmp_path / "table"), str(tmp_path / "log"))
    stored = S.read_batches(spark, str(tmp_path / "table/pairs"), S.PAIRS_SCHEMA)
    pairs = V.item_transition_probabilities(spark, odd).where("item_a < item_b")
    assert rows_of_spark(stored, ["low", "high", "total_ocr_dupla"]) == rows_of_spark(pairs, ["item_a", "item_b", "total_ocr_dupla"])
