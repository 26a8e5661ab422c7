"""Quartiles by rank, against the sorted values."""

import math
import os
from bisect import bisect_left, bisect_right

import pytest

from sessionflow.plans import profiles, views
from sessionflow.sources.tables import read_table
from tests.helpers import duck


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_quartiles_have_their_ranks(spark, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    got = {(r["table_name"], r["column_name"]): r for r in profiles.profile_numeric_quartiles(spark, base).collect()}
    assert {("view_log", "timeframe"), ("item_meta", "price"), ("rank_lists", "session_line"), ("article_clicks", "click_os")} < got.keys()
    assert not {("run_reports", "metrics"), ("item_vectors", "vector"), ("view_log", "eventdate")} & got.keys()
    for table in {t for t, _ in got}:
        columns = [c for t, c in got if t == table]
        rows = read_table(spark, base, table).select(*columns).collect()
        for c in columns:
            r, values = got[table, c], sorted(x[c] for x in rows if x[c] is not None and not math.isnan(x[c]))
            assert r["count"] == len(values)
            if not values:
                assert r["q25"] is r["median"] is r["q75"] is None
                continue
            assert r["q25"] <= r["median"] <= r["q75"]
            for q, value in ((0.25, r["q25"]), (0.5, r["median"]), (0.75, r["q75"])):
                first, last = bisect_left(values, value) + 1, bisect_right(values, value)
                slack = max(1, 0.001 * len(values))
                assert first <= last and first - slack <= q * len(values) <= last + slack


def test_nan_nulls_and_no_numbers(spark):
    rows = spark.createDataFrame([(float("nan"), None, "x"), (2.0, None, "y"), (None, None, "z")], "`a.b` double, n int, s string")
    assert [tuple(r) for r in profiles.numeric_quartiles(rows).collect()] == [("a.b", 1, 2.0, 2.0, 2.0), ("n", 0, None, None, None)]
    assert profiles.numeric_quartiles(rows.select("s")).count() == 0


def test_column_profile_in_sql(spark, odd):
    got = {r["column_name"]: r for r in views.profile_table_columns(spark, odd).collect()}
    con = duck(odd)
    assert len(got) == len(read_table(spark, odd, "view_log").columns)
    for c, r in got.items():
        rows, nulls, distinct, low, high = con.execute(f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}), min({c})::VARCHAR, max({c})::VARCHAR FROM view_log").fetchone()
        assert (r["rows"], r["nulls"], r["distinct"], r["min_value"], r["max_value"]) == (rows, nulls, distinct, low, high)
        if c == "eventdate":
            assert r["mean"] is r["stddev"] is None
        else:
            assert (r["mean"], r["stddev"]) == pytest.approx(con.execute(f"SELECT avg({c}), stddev_samp({c}::DOUBLE) FROM view_log").fetchone())


def test_columns_are_profiled_one_at_a_time(spark, odd):
    """Distinct values of several columns in one pass would all be held by the same tasks."""
    assert "Expand" not in views.profile_table_columns(spark, odd)._jdf.queryExecution().toString()
