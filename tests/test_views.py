import re
from collections import Counter

import pytest

from sessionflow.operators import pairs as P
from sessionflow.plans import views as V
from tests.helpers import assert_same, duck


def test_time_split(spark, sf001):
    assert_same(V.split_train_test_by_time(spark, sf001), sf001, V.TIME_SPLIT_SQL)


def test_known_new_test_rows(spark, sf001):
    assert_same(V.restrict_test_to_known_items(spark, sf001), sf001, V.KNOWN_NEW_TEST_ROWS_SQL)


def test_split_item_coverage(spark, sf001):
    assert_same(V.compare_split_item_coverage(spark, sf001), sf001, V.SPLIT_ITEM_COVERAGE_SQL)


def test_transition_probabilities(spark, sf001):
    assert_same(V.item_transition_probabilities(spark, sf001), sf001, V.TRANSITION_PROBABILITIES_SQL)


def test_top_co_viewed(spark, sf001):
    assert_same(V.top_co_viewed_items(spark, sf001), sf001, V.TOP_CO_VIEWED_SQL)


def test_neighbour_sets(spark, sf001):
    assert_same(V.item_neighbour_sets(spark, sf001), sf001, V.NEIGHBOUR_SETS_SQL)


def test_khop(spark, sf001):
    assert_same(V.item_khop_neighbourhood(spark, sf001), sf001, V.KHOP_DEPTH1_SQL)


def test_pair_graph(spark, sf001):
    assert_same(V.build_item_pair_graph(spark, sf001), sf001, V.PAIR_GRAPH_SQL)


def test_item_cosine(spark, sf001):
    assert_same(V.item_cosine_similarity(spark, sf001), sf001, V.ITEM_COSINE_SQL)


def test_session_index(spark, sf001):
    assert_same(V.session_index_by_first_seen(spark, sf001), sf001, V.SESSION_INDEX_SQL)


def test_session_folds(spark, sf001):
    assert_same(V.assign_session_folds(spark, sf001), sf001, V.SESSION_FOLDS_SQL)


def _walk_reach(edges, depth):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    out = {}
    for item in adj:
        reached, frontier = set(adj[item]), set(adj[item])
        for _ in range(depth):
            frontier = {y for x in frontier for y in adj[x]}
            reached |= frontier
        out[item] = sorted(reached)
    return out


def _counts(spark, edges):
    rows = [(a, b, 1) for a, b in edges] + [(b, a, 1) for a, b in edges]
    return spark.createDataFrame(rows, "item_a bigint, item_b bigint, total_ocr_dupla long")


def test_khop_small_graphs_brute_force(spark):
    from sessionflow.operators.pairs import khop_reachable

    example = [(10, 20), (10, 30), (20, 30), (30, 40)]
    got = {r["item"]: list(r["reachable"]) for r in khop_reachable(_counts(spark, example), 1).collect()}
    assert got == {i: [10, 20, 30, 40] for i in (10, 20, 30, 40)}
    # a path with a pendant pair, negative and very large ids, a hub; depth 0 gives the neighbour sets
    odd = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (-7, 8), (2**40, 1), (100, 101), (100, 102), (100, 103), (103, 104)]
    for depth in (0, 1, 2, 3):
        df = khop_reachable(_counts(spark, odd), depth)
        got = {r["item"]: (list(r["reachable"]), r["n_reachable"]) for r in df.collect()}
        want = _walk_reach(odd, depth)
        assert got == {k: (v, len(v)) for k, v in want.items()}, (depth, limit)


def test_khop_reach_spans_bitmap_buckets(spark):
    from pyspark.sql import functions as F

    from sessionflow.operators.pairs import khop_reachable

    # a cycle of 70000 items: ids fill three bitmap buckets and the items next to the wrap-around
    # reach ids in the first and the last bucket
    n = 70000
    ring = spark.range(0, n).select(F.col("id").alias("item_a"), ((F.col("id") + 1) % n).alias("item_b"), F.lit(1).cast("long").alias("total_ocr_dupla"))
    counts = ring.unionByName(ring.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "total_ocr_dupla"))
    df = khop_reachable(counts, 1)
    stats = df.agg(F.count(F.lit(1)), F.min("n_reachable"), F.max("n_reachable")).first()
    assert tuple(stats) == (n, 5, 5)
    got = {r["item"]: list(r["reachable"]) for r in df.filter(F.col("item").isin(0, 1, 32767, 32768, n - 1)).collect()}
    for i, reach in got.items():
        assert reach == sorted((i + d) % n for d in (-2, -1, 0, 1, 2)), i


def test_history_cooccurrence_counts_every_history(spark, odd):
    table = V.prepare_view_sessions(spark, odd).select("ItemID", "ItemIDHistory").collect()
    targets, want = {r["ItemID"] for r in table}, Counter()
    for r in table:
        known = [i for i in r["ItemIDHistory"] if i != 0 and i in targets]
        want.update((a, b) for a in known for b in known if a != b)
    got = {(r["item_a"], r["item_b"]): r["score"] for r in V.history_cooccurrence_scores(spark, odd).collect()}
    assert got == want


def test_pairs_without_long_sessions(spark, odd):
    assert_same(V.session_length_capped_pairs(spark, odd), odd, V.LENGTH_CAPPED_PAIRS_SQL)


def test_training_windows_differ_in_train_rows_alone(spark, odd):
    con = duck(odd)
    con.execute(f"CREATE TEMP TABLE seen AS {V.TIME_SPLIT_SQL}")
    rows = {(r["days"], r["model"]): r for r in V.training_window_study(spark, odd, windows=(3, 8)).collect()}
    assert len(rows) == 6 and len({r["count"] for r in rows.values()}) == 1
    for days in (3, 8):
        train = f"(SELECT * FROM seen, (SELECT max(Timestamp) AS t FROM seen) WHERE Timestamp >= t - INTERVAL {days} DAY AND Timestamp < t - INTERVAL 1 DAY)"
        want = con.execute(f"""SELECT count(*), count(DISTINCT SessionID), count(DISTINCT ItemID),
            (SELECT avg((ItemID IN (SELECT ItemID FROM {train}))::INT) FROM
               (SELECT *, row_number() OVER (PARTITION BY SessionID ORDER BY Timestamp, ItemID) AS place FROM seen)
             WHERE place > 1 AND Timestamp >= (SELECT max(Timestamp) FROM seen) - INTERVAL 1 DAY) FROM {train}""").fetchall()[0]
        for model in ("most_popular", "cooccurrence", "item_knn"):
            r = rows[days, model]
            assert (r["train_rows"], r["train_sessions"], r["train_items"]) == want[:3] and abs(r["known_share"] - want[3]) < 1e-9


def test_training_windows_are_stored_and_studied_one_by_one(spark, odd, monkeypatch):
    """Otherwise each step of each baseline would read the whole log again, in one plan for all windows."""
    read, quality = [], V.baseline_quality
    monkeypatch.setattr(V, "baseline_quality", lambda train, *rest: read.extend(train.inputFiles()) or quality(train, *rest))
    study = V.training_window_study(spark, odd, windows=(3, 8))
    assert read and all("/window-" in path for path in read)
    assert all("/study-" in path for path in study.inputFiles())


def test_training_windows_do_not_depend_on_each_other(spark, odd):
    together = V.training_window_study(spark, odd, windows=(3, 8)).collect()
    assert [r["days"] for r in together] == [3] * 3 + [8] * 3
    assert together[:3] == V.training_window_study(spark, odd, windows=(3,)).collect()


def test_khop_reach_is_written_out_last_and_not_shuffled(spark, capsys):
    from sessionflow.operators.pairs import khop_reachable

    khop_reachable(_counts(spark, [(1, 2), (2, 3), (3, 4)]), 1).explain()
    above = capsys.readouterr().out.split("MapInArrow")[0]
    assert "Exchange" not in above and "Aggregate" not in above


def test_pair_figures_are_not_joined_to_the_pairs(spark, odd, capsys):
    for job in (V.item_transition_probabilities, V.session_length_capped_pairs, V.item_cosine_similarity):
        job(spark, odd).explain()
        counted = capsys.readouterr().out.split("total_ocr_dupla")
        assert len(counted) > 1 and "Join" not in counted[0]


@pytest.mark.parametrize("job", [V.item_cosine_similarity, V.item_transition_probabilities, V.top_co_viewed_items])
def test_tasks_count_a_bounded_number_of_pairs(spark, odd, monkeypatch, job):
    pairs = V.item_transition_probabilities(spark, odd).where("item_a < item_b").selectExpr("sum(total_ocr_dupla)").first()[0]
    monkeypatch.setattr(P, "TASK_PAIRS", pairs // 50)
    parts = re.search(r"hashpartitioning\(low#\d+L?, (\d+)\), REPARTITION_BY_NUM", job(spark, odd)._jdf.queryExecution().toString())
    assert parts and int(parts[1]) >= 50
