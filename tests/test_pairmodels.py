import math

from pyspark.sql import functions as F
from sessionflow.operators import pairs as P


def _graph_and_edges(spark):
    # made-up rows for the test: 40 items; item 0 is a hub linked to every item, 1..39 form a ring,
    # and pair (5, 5) repeats an item on both sides
    ring = [(i, i % 39 + 1) for i in range(1, 40)]
    links = [(0, i) for i in range(1, 40)] + ring
    edges = spark.createDataFrame([(a, b) for a, b in links] + [(b, a) for a, b in links], "item bigint, nb bigint")
    graph = spark.createDataFrame([(a, b) for a, b in ring[:10]] + [(0, 3), (5, 5), (7, 2)], "item_a bigint, item_b bigint")
    return graph, edges, links


def _brute_candidates(graph_rows, links):
    nbrs = {}
    for a, b in links:
        nbrs.setdefault(a, set()).add(b)
        nbrs.setdefault(b, set()).add(a)
    vocab = {a for a, _ in graph_rows}
    return {(a, b): vocab - nbrs.get(a, set()) - nbrs.get(b, set()) - {a, b} for a, b in graph_rows}


def test_near_pairs_look_ahead_without_a_join(spark, capsys):
    # made-up rows for the test: a session of six items and one of two
    rows = [(1, 9, 10 + p, p) for p in range(1, 7)] + [(2, 9, 30, 1), (2, 9, 31, 2)]
    near = P.near_pairs(spark.createDataFrame(rows, "SessionID long, session_time long, ItemID long, pos int"), 2, 4)
    want = {(s, a, b, p, abs(p - q)) for s, _, a, p in rows for t, _, b, q in rows if s == t and 0 < abs(p - q) <= 2 and p <= 4}
    got = [(r["SessionID"], r["item_a"], r["item_b"], r["pos_a"], r["relative_pos"]) for r in near.collect()]
    assert set(got) == want and len(got) == len(want)
    near.explain()
    assert "Join" not in capsys.readouterr().out


def test_pairs_of_long_sessions_are_counted_part_by_part(spark, monkeypatch):
    # made-up rows for the test: a session of eleven items, which is cut into parts, two short ones, and a null item
    sessions = {1: range(11), 2: (0, 3, 7), 3: (3, 7)}
    monkeypatch.setattr(P, "PART_ITEMS", 3)
    rows = spark.createDataFrame([(s, i) for s, items in sessions.items() for i in items] + [(3, None)], "SessionID long, ItemID long")
    facts = spark.createDataFrame([(i, 10 * i) for i in range(11)], "item_a long, x long")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in P.pair_counts(rows, facts, {"short": F.col("length") <= 3}).select("item_a", "item_b", "x", "x_b", "total_ocr_dupla", "short").collect()}
    both = lambda a, b, of: sum(a in sessions[s] and b in sessions[s] for s in of)
    assert got == {(a, b): (10 * a, 10 * b, both(a, b, (1, 2, 3)), both(a, b, (2, 3))) for a in range(11) for b in range(11) if a != b}
