"""Jobs whose result SQL states in full, over tables with nulls and repeated rows."""

import pytest

from sessionflow.plans import clicks, lists, marketplace, views
from tests.helpers import assert_same, duck

STATED = [
    (lists.catalogue_coverage_at_k, lists.CATALOGUE_COVERAGE_SQL),
    (lists.remap_item_ids, lists.REMAPPED_IDS_SQL),
    (lists.route_lists_by_rule, lists.ROUTED_LISTS_SQL),
    (lists.pick_hardest_negatives, lists.HARDEST_NEGATIVES_SQL),
    (clicks.article_session_check, clicks.ARTICLE_SESSION_CHECK_SQL),
]


@pytest.mark.parametrize("job, sql", STATED, ids=lambda value: getattr(value, "__name__", ""))
def test_job(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql, tol=1e-6)


@pytest.mark.parametrize("job, sql, tol", [
    (marketplace.split_holdout_lines, marketplace.HOLDOUT_SPLIT_SQL, 0),
    (marketplace.minmax_scale_features, marketplace.MINMAX_SQL, 1.01e-3),
    (marketplace.standardize_features, marketplace.STANDARDIZED_SQL, 1e-5),
], ids=["split", "minmax", "standardize"])
def test_job_with_held_out_lines(spark, odd, job, sql, tol):
    # fewer lines than the default, so that both sides have some
    assert_same(job(spark, odd, test_size=300), odd, sql.replace("5000", "300"), tol=tol)


def test_estimated_sessions_are_near_the_exact_count(spark, sf001):
    exact = dict(duck(sf001).execute("SELECT item_id, count(DISTINCT session_id) FROM view_log GROUP BY 1").fetchall())
    got = {r["item_id"]: r["sessions_est"] for r in views.approx_distinct_sessions_per_item(spark, sf001).collect()}
    errors = sorted(abs(got[i] - n) / n for i, n in exact.items())
    assert got.keys() == exact.keys() and errors[int(len(errors) * 0.95)] <= 0.05 and errors[-1] <= 0.15


def test_estimated_lengths_have_near_ranks(spark, sf001):
    lengths = [r[0] for r in duck(sf001).execute("SELECT count(DISTINCT item_id) AS n FROM view_log GROUP BY session_id ORDER BY n").fetchall()]
    for r in views.approx_session_length_quantiles(spark, sf001).collect():
        below, upto = sum(n < r["value"] for n in lengths), sum(n <= r["value"] for n in lengths)
        assert below - 0.01 * len(lengths) <= r["q"] * len(lengths) <= upto + 0.01 * len(lengths)


def test_sampled_sessions_are_whole(spark, sf001):
    rows = duck(sf001).execute("SELECT session_id, count(*) FROM view_log GROUP BY 1").fetchall()
    kept = {r["session_id"]: r["count"] for r in views.sample_sessions_fraction(spark, sf001, fraction=0.3).groupBy("session_id").count().collect()}
    assert all(kept[s] == n for s, n in rows if s in kept) and 0.25 < len(kept) / len(rows) < 0.35
