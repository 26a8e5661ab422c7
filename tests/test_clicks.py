from collections import Counter

import numpy as np
from sessionflow.plans import clicks as C
from sessionflow.sources.tables import read_table
from tests.helpers import duck


def found(lists, held):
    return sum(article in lists[reader] for reader, article in held.items())


def test_factor_lists_find_held_out_articles_like_popularity_does(spark, sf001):
    rows = C.hold_out_latest(C._confidence(read_table(spark, sf001, "article_clicks"))).collect()
    held = {r["user_id"]: r["article_id"] for r in rows if r["held_out"]}
    seen, popular = {}, Counter()
    for r in rows:
        if not r["held_out"]:
            seen.setdefault(r["user_id"], set()).add(r["article_id"])
            popular[r["article_id"]] += r["clicks"]
    order = sorted(popular, key=lambda a: (-popular[a], a))
    by_popularity = {u: [a for a in order if a not in s][:20] for u, s in seen.items()}
    lists = {r["user_id"]: r["items"] for r in C.implicit_factor_recommendations(spark, sf001).collect()}
    assert lists.keys() == seen.keys()
    assert all(len(set(items)) == len(items) == min(20, len(order) - len(seen[u])) and not seen[u] & set(items) for u, items in lists.items())
    assert found(lists, held) >= 0.9 * found(by_popularity, held)


def test_factor_lists_follow_the_readers_group(spark):
    # made-up clicks: even and odd readers each know only their own hundred articles
    rows = [(u, u % 2 * 100 + (u * 37 + i * i * 11) % 100, u * 100 + i) for u in range(300) for i in range(6)]
    clicks = spark.createDataFrame(rows, "user_id long, click_article_id long, click_timestamp long")
    own = [article // 100 == r["user_id"] % 2 for r in C.recommend_articles(clicks).collect() for article in r["items"]]
    assert len(own) == 300 * 20 and sum(own) >= 0.9 * len(own)


def test_negatives_are_uniform_over_unclicked_articles(spark):
    # made-up clicks: reader 1 knows 2 of 10 articles, reader 2 all but one, reader 3 every one
    positives = [(1, 10), (1, 70)] + [(2, a * 10) for a in range(9)] + [(3, a * 10) for a in range(10)]
    rows = C.with_negatives(spark.createDataFrame(positives, "user_id long, article_id long"), 2000).collect()
    drawn = Counter((r["user_id"], r["article_id"]) for r in rows if r["label"] == 0)
    assert sorted((r["user_id"], r["article_id"]) for r in rows if r["label"] == 1) == sorted(positives)
    assert not set(drawn) & set(positives)
    assert {a for u, a in drawn if u == 1} == {a * 10 for a in range(10)} - {10, 70}
    assert all(400 < n < 600 for (u, _), n in drawn.items() if u == 1)
    assert drawn[2, 90] == 9 * 2000 and sum(drawn.values()) == 11 * 2000


def test_every_click_gets_one_negative(spark, odd):
    rows = C.sample_negative_interactions(spark, odd).toPandas()
    n = duck(odd).execute("SELECT count(DISTINCT (user_id, click_article_id)) FROM article_clicks").fetchall()[0][0]
    assert (rows.label == 1).sum() == (rows.label == 0).sum() == n
    assert not set(map(tuple, rows[rows.label == 0][["user_id", "article_id"]].values)) & set(map(tuple, rows[rows.label == 1][["user_id", "article_id"]].values))
