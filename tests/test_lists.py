import math

import pytest
from sessionflow.plans import lists as L
from tests import listref


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_list_metrics_brute_force(spark, sf001):
    want = listref.per_list_metrics(sf001)
    got = {r["list_id"]: r for r in L.list_relevance_metrics(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert list(g["relevance"]) == w["relevance"]
        assert list(g["grades"]) == w["grades"]
        for m in ("ap", "mrr_at_10", "ndcg_at_10", "ndcg_ml"):
            assert _close(g[m], w[m]), (k, m, g[m], w[m])


def test_model_report_brute_force(spark, sf001):
    want = listref.per_list_metrics(sf001)
    got = {r["model"]: r for r in L.evaluate_rank_lists(spark, sf001).collect()}
    models = {w["model"] for w in want.values()}
    assert set(got) == models
    for m in models:
        rows = [w for w in want.values() if w["model"] == m]
        assert got[m]["count"] == len(rows)
        for c in ("ap", "p_at_1", "mrr_at_5", "mrr_at_10", "ndcg_at_5", "ndcg_at_10", "ndcg_at_20", "ndcg_ml"):
            assert _close(got[m][c], sum(r[c] for r in rows) / len(rows))


def test_domain_share_and_rerank(spark, sf001):
    lists, _, meta = listref.load(sf001)
    share = {r["list_id"]: r for r in L.list_domain_share(spark, sf001).collect()}
    rer = {r["list_id"]: r for r in L.domain_rerank_lists(spark, sf001).collect()}
    n = 0
    for list_id, _, _, items in lists:
        if items is None:
            assert list_id not in share
            continue
        doms = [meta.get(x) for x in items]
        m, c = listref.mode(doms)
        assert share[list_id]["domain_mode"] == m and share[list_id]["mode_count"] == c
        assert _close(share[list_id]["share"], c / len(items) if items else 0.0)
        new, _, moved = listref.rerank(items, doms, 0.4)
        assert list(rer[list_id]["items"]) == new[:10]
        assert rer[list_id]["reranked"] == moved
        n += 1
    assert n == len(share) == len(rer)


def test_fusion_brute_force(spark, sf001):
    lists, _, _ = listref.load(sf001)
    want = listref.fuse(lists)
    got = {(r["session_line"], r["method"]): list(r["items"]) for r in L.ensemble_rank_lists(spark, sf001).collect()}
    assert got == want


def test_runoff_brute_force(spark, sf001):
    lists, _, _ = listref.load(sf001)
    want = listref.runoff(lists)
    got = {r["session_line"]: list(r["items"]) for r in L.instant_runoff_fusion(spark, sf001).collect()}
    assert got == want


def test_sweep_gives_the_mean_of_the_reranked_lists(spark, sf001):
    lists, lines, meta = listref.load(sf001)
    found = {}
    for _, line, model, items in lists:
        if line not in lines or lines[line][1] is None:
            continue
        target, domains = lines[line][1], [meta.get(x) for x in items or []]
        for step in range(11):
            moved, of, _ = listref.rerank(items or [], domains, step / 10)
            score = listref.metrics(moved, target, of, meta.get(target))["ndcg_ml"]
            found.setdefault((model, step), []).append(score)
    got = {(r["model"], round(r["percent_limit"] * 10)): (r["count"], r["ndcg_ml"]) for r in L.rerank_limit_sweep(spark, sf001).collect()}
    assert got == {key: (len(scores), pytest.approx(sum(scores) / len(scores))) for key, scores in found.items()}


def test_personalisation_pairs(spark, sf001):
    lists, _, _ = listref.load(sf001)
    got = {r["model"]: r for r in L.list_personalisation(spark, sf001).collect()}
    by_model = {}
    for _, _, model, items in lists:
        if items is None:
            continue
        by_model.setdefault(model, []).append({x for x in items[:10] if x not in (None, 0)})
    for model, sets in by_model.items():
        pairs = [(a, b) for i, a in enumerate(sets) for b in sets[i + 1:]]
        want = 1 - sum(len(a & b) / 10 for a, b in pairs) / len(pairs) if len(sets) > 1 else None
        assert got[model]["lists"] == len(sets)
        assert (want is None and got[model]["personalisation"] is None) or _close(got[model]["personalisation"], want)


def test_random_is_permutation(spark, sf001):
    lists, _, _ = listref.load(sf001)
    cands = {}
    for _, line, _, items in lists:
        if items:
            cands.setdefault(line, set()).update(x for x in items if x not in (None, 0))
    got = {r["session_line"]: list(r["items"]) for r in L.rank_random(spark, sf001).collect()}
    assert {k: set(v) for k, v in got.items()} == {k: v for k, v in cands.items() if v}
    assert all(len(v) == len(set(v)) for v in got.values())
    again = {r["session_line"]: list(r["items"]) for r in L.rank_random(spark, sf001).collect()}
    assert again == got


def test_submission_file_is_ordered_by_line(spark, sf001, tmp_path):
    import glob
    import os

    out = str(tmp_path / "out")
    sub = L.export_submission_lists(spark, sf001, out_dir=out)
    want = [",".join(str(x) for x in r["items"]) for r in sub.orderBy("session_line").collect()]
    parts = sorted(glob.glob(os.path.join(out, "submission", "part-*")))
    got = [line.rstrip("\n") for p in parts for line in open(p)]
    assert got == want
    assert all(len(line.split(",")) == 10 for line in got)
