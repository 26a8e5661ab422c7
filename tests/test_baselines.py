import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sessionflow.operators import baselines as B
from sessionflow.operators import pairs as P
from sessionflow.plans import marketplace as M
from sessionflow.plans import views as V
from tests.helpers import duck


def _split(base):
    con = duck(base)
    return con.execute(V.TIME_SPLIT_SQL).fetchall()


def _reference(base, scorer):
    rows = _split(base)
    sessions = defaultdict(list)
    for s, i, t, sp in rows:
        sessions[s].append((t, i, sp))
    for v in sessions.values():
        v.sort()
    train_sessions = Counter()
    for v in sessions.values():
        for t, i, sp in v:
            if sp == "train":
                train_sessions[i] += 1
    popular = sorted(train_sessions, key=lambda i: (-train_sessions[i], i))[:100]
    scores = scorer(sessions, train_sessions)
    neigh = defaultdict(list)
    for (a, b), sc in scores.items():
        if sc > 0:
            neigh[a].append((round(sc, 12), b))
    for a in neigh:
        neigh[a] = [b for sc, b in sorted(neigh[a], key=lambda x: (-x[0], x[1]))[:100]]
    out = {}
    for s, v in sessions.items():
        for k in range(1, len(v)):
            t, i, sp = v[k]
            if sp != "test":
                continue
            last = v[k - 1][1]
            items, seen = [], set()
            for x in neigh.get(last, []) + popular:
                if x not in seen:
                    seen.add(x)
                    items.append(x)
            out[(s, i)] = (last, items[:100])
    return out


def cooc_scorer(sessions, _):
    scores = Counter()
    for v in sessions.values():
        train = [i for t, i, sp in v if sp == "train"]
        for k in range(len(train)):
            doc = train[max(0, k - 10):k]
            for a in doc:
                for b in doc:
                    if a != b:
                        scores[(a, b)] += 1
    return scores


def knn_scorer(sessions, train_sessions):
    shared = Counter()
    for v in sessions.values():
        train = sorted({i for t, i, sp in v if sp == "train"})
        for a in train:
            for b in train:
                if a != b:
                    shared[(a, b)] += 1
    return {k: c / math.sqrt(train_sessions[k[0]] * train_sessions[k[1]]) for k, c in shared.items()}


def test_rank_cooccurrence(spark, sf001):
    want = _reference(sf001, cooc_scorer)
    got = {(r["SessionID"], r["ItemID"]): (r["last"], list(r["items"])) for r in V.rank_cooccurrence(spark, sf001).collect()}
    assert got == want


def test_tasks_count_a_bounded_number_of_near_pairs(spark, monkeypatch):
    """Of five items in a row seven pairs are fewer than three places apart, of three items three."""
    rows = spark.createDataFrame([(1, i, i) for i in range(5)] + [(2, i, i) for i in range(3)], "SessionID bigint, ItemID bigint, Timestamp bigint")
    monkeypatch.setattr(P, "TASK_PAIRS", 0.1)
    near = B.pairs_by_documents(rows, 3, F.lit(1))
    assert re.search(r"hashpartitioning\(low#\d+L?, high#\d+L?, 100\), REPARTITION_BY_NUM", near._jdf.queryExecution().toString())
    assert near.agg(F.sum("score")).first()[0] == 20


def test_rank_item_knn(spark, sf001):
    want = _reference(sf001, knn_scorer)
    got = {(r["SessionID"], r["ItemID"]): (r["last"], list(r["items"])) for r in V.rank_item_knn(spark, sf001).collect()}
    assert got == want


def test_holdout_quality_consistent(spark, sf001):
    rows = {r["model"]: r for r in V.holdout_evaluate_baselines(spark, sf001).collect()}
    recs = _reference(sf001, cooc_scorer)
    ranks = [items.index(i) + 1 if i in items else None for (s, i), (last, items) in recs.items()]
    mrr = sum(1 / r if r and r <= 10 else 0 for r in ranks) / len(ranks)
    assert rows["cooccurrence"]["count"] == len(ranks)
    assert math.isclose(rows["cooccurrence"]["mrr_at_10"], mrr, rel_tol=1e-9)
    assert set(rows) == {"most_popular", "cooccurrence", "item_knn"}


def test_baselines_share_one_stored_split(spark, odd):
    """Otherwise each of them, and each step of one, would shuffle the whole view log anew."""
    for job in (V.holdout_evaluate_baselines, V.rank_item_knn):
        assert all("/split-" in path for path in job(spark, odd).inputFiles())


def test_rank_most_popular(spark, sf001):
    con = duck(sf001)
    lines = con.execute("SELECT line_no, item_bought FROM session_logs ORDER BY line_no").fetchall()
    catalogue = sorted(r[0] for r in con.execute("SELECT item_id FROM item_meta").fetchall())
    test = {l for l, _ in lines[-300:]}
    known = set(catalogue)
    pop = Counter(b for l, b in lines if l not in test and b in known)
    top = sorted(catalogue, key=lambda i: (-pop[i], i))[:100]
    got = {r["line_no"]: list(r["items"]) for r in M.rank_most_popular(spark, sf001, test_size=300).collect()}
    assert got == {l: top for l in test}
