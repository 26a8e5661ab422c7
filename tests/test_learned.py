"""Models learned from sessions, triplets and lists: measured on what they were not fitted on."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sessionflow.operators import interactions as I
from sessionflow.operators.ordering import smallest
from sessionflow.plans import lists as L
from sessionflow.plans import marketplace as M
from sessionflow.plans import views as V


@pytest.fixture(scope="module")
def views(spark, sf001):
    return I.dedup_earliest(V._views(spark, sf001)).checkpoint()


def test_smallest_keys_are_exact(spark):
    rows = spark.range(50_000).select("id", (F.xxhash64("id") % 9000).alias("key")).checkpoint()
    order = sorted((r["key"], r["id"]) for r in rows.collect())
    for n in (0, 1, 777, 49_999, 50_000, 60_000):
        assert sorted((r["key"], r["id"]) for r in smallest(rows, "key", ["id"], n).collect()) == order[:n]


def test_balanced_sample_has_all_purchases_and_rare_domains(spark, sf001):
    drawn = M.sample_domain_balanced_views(spark, sf001, n_views=3000).checkpoint()
    again = M.sample_domain_balanced_views(spark, sf001, n_views=3000)
    assert sorted(map(str, drawn.collect())) == sorted(map(str, again.collect()))
    events = M.explode_nested_sessions(spark, sf001).join(M._items(spark, sf001).select(F.col("item_id").cast("string").alias("event_info"), "domain_id"), "event_info")
    assert drawn.where("event_type = 'view'").count() == 3000
    assert drawn.where("event_type = 'buy'").count() == events.where("event_type = 'buy'").count()
    count = lambda rows: Counter(r["domain_id"] for r in rows.where("event_type = 'view'").collect())
    every, kept = count(events), count(events.join(drawn, ["session_id", "event_pos", "event_type"], "left_semi"))
    largest = every.most_common(1)[0][0]
    assert kept[largest] / 3000 < every[largest] / sum(every.values())
    assert {r["set"] for r in drawn.collect()} == {"train", "val"}


def test_best_model_labels_follow_the_metrics(spark, sf001):
    scores = defaultdict(list)
    for r in L._metrics(spark, sf001).collect():
        scores[r["session_line"]].append((-r["ndcg_ml"], L.MODEL_ORDER.index(r["model"]), r["model"]))
    want = {line: ("most_popular" if -min(found)[0] <= 0.1 else min(found)[2], pytest.approx(-min(found)[0])) for line, found in scores.items()}
    assert {r["session_line"]: (r["label"], r["best_ndcg"]) for r in L.label_best_model_per_line(spark, sf001).collect()} == want


def test_router_answers_every_labelled_line(spark, sf001):
    labels = {r["session_line"]: r["label"] for r in L.label_best_model_per_line(spark, sf001).collect()}
    rows = L.train_router_forest(spark, sf001, trees=10).collect()
    assert {r["session_line"]: r["label"] for r in rows} == labels and len(rows) == len(labels)
    assert {r["predicted"] for r in rows} <= set(labels.values()) and all(0 < r["probability"] <= 1 for r in rows)
    assert 0.1 < sum(r["set"] == "test" for r in rows) / len(rows) < 0.3


def test_mean_embedding_ranks_by_the_mean_product(spark, sf001):
    rows = {r["item_id"]: r["vector"] for r in L.read_table(spark, sf001, "item_vectors").where("vector is not null").collect()}
    viewed = defaultdict(list)
    for r in L.timed(L.explode_sessions(L._lines(spark, sf001))).where("is_view").collect():
        viewed[r["session_id"]] += [rows[r["item"]]] if r["item"] in rows else []
    for r in L.rank_mean_embedding(spark, sf001).orderBy("session_line").limit(40).collect():
        history = viewed[r["session_line"]]
        score = lambda i: sum(x * y for h in history for x, y in zip(rows[i], h)) / len(history) if history and i in rows else 0.0
        found = [score(i) for i in r["items"]]
        assert all(a >= b - 1e-6 for a, b in zip(found, found[1:]))
        assert r["top_score"] == pytest.approx(found[0], abs=1e-6)
