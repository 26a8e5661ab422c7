"""Baseline recommenders over a time-split interaction table.

Scores are item-item tables built from training rows only; a test row is answered from the
neighbour list of its previous item, so the work is (items x neighbours), never items x sessions.
Each item's neighbour list is cut to the list size with a window group limit (Spark keeps at most
that many rows per item on the map side), then filled from one bounded popularity list that is
shared by every row (a scalar subquery, not a broadcast of a growing table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.operators import pairs as P

ORDER = ["Timestamp", "ItemID"]


def answered_test_rows(split: DataFrame) -> DataFrame:
    """Test rows that have an earlier row in their session (either side), with ``last`` = that row's item."""
    w = Window.partitionBy("SessionID").orderBy(*ORDER)
    return split.withColumn("last", F.lag("ItemID").over(w)).filter((F.col("split") == "test") & F.col("last").isNotNull())


def popular_train_items(split: DataFrame, size: int = 100) -> Column:
    """The ``size`` train items with most train sessions (ties smaller id) as one array (scalar subquery)."""
    train = split.filter(F.col("split") == "train")
    counts = train.groupBy("ItemID").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("ItemID")).limit(size)
    return top.agg(F.transform(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), "ItemID"))), lambda s: s["ItemID"])).scalar()


def pairs_by_documents(rows: DataFrame, reach: int, documents: Column) -> DataFrame:
    """(item_a, item_b, score): in how many history documents two items of a session stand together.

    Documents of a session overlap, so a pair is emitted once with the number of ``documents`` holding it, a column over the
    positions ``first`` < ``second`` and the session's ``length``.  Only items fewer than ``reach`` places apart share one.
    """
    session = Window.partitionBy("SessionID")
    ordered = session.orderBy(*ORDER)
    placed = rows.select("SessionID", "ItemID", "Timestamp", F.row_number().over(ordered).alias("first"), F.count(F.lit(1)).over(session).alias("length"))
    later = F.collect_list(F.struct(F.col("first").alias("second"), F.col("ItemID").alias("other"))).over(ordered.rowsBetween(1, reach - 1))
    pairs = placed.select("ItemID", "first", "length", later.alias("later")).select("ItemID", "first", "length", F.inline("later"))
    counts = pairs.select(F.least("ItemID", "other").alias("low"), F.greatest("ItemID", "other").alias("high"), documents.alias("n")).where("n > 0")
    # pairs are mostly different, so counting them before they meet would fill a task's memory and hardly save rows
    counts = counts.repartition(P.pair_parts(rows, reach), "low", "high").groupBy("low", "high").agg(F.sum("n").cast("long").alias("score"))
    directions = F.array(F.struct(F.col("low").alias("item_a"), F.col("high").alias("item_b")), F.struct(F.col("high").alias("item_a"), F.col("low").alias("item_b")))
    return counts.select(F.inline(directions), "score")


def history_documents_cooccurrence(split: DataFrame, window: int = 10) -> DataFrame:
    """(item_a, item_b, score): number of train documents (the up to ``window`` train items just before a
    train row of the same session) holding both items."""
    held_until = F.least(F.col("first") + window, F.col("length"))
    return pairs_by_documents(split.filter(F.col("split") == "train"), window, held_until - F.col("second"))


def train_session_cosine(split: DataFrame) -> DataFrame:
    """(item_a, item_b, score): cosine of the items' train-session incidence."""
    train = split.filter(F.col("split") == "train").select("SessionID", "ItemID")
    per_item = train.groupBy(F.col("ItemID").alias("item_a")).agg(F.count(F.lit(1)).alias("n"))
    return P.pair_counts(train, per_item).select("item_a", "item_b", (F.col("total_ocr_dupla") / F.sqrt(F.col("n") * F.col("n_b"))).alias("score"))


def neighbour_lists(scores: DataFrame, size: int = 100) -> DataFrame:
    """(item_a, neighbours): up to ``size`` items with score > 0, score descending, ties smaller id."""
    # scores equal in exact arithmetic are compared after rounding away floating noise
    w = Window.partitionBy("item_a").orderBy(F.round("score", 12).desc(), F.col("item_b"))
    top = scores.filter(F.col("score") > 0).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= size)
    return top.groupBy("item_a").agg(F.array_sort(F.collect_list(F.struct("_r", "item_b"))).alias("_s")).select(
        "item_a", F.transform("_s", lambda s: s["item_b"]).alias("neighbours")
    )


def recommend(rows: DataFrame, scores: DataFrame, popular: Column, size: int = 100) -> DataFrame:
    """Per answered row: its previous item's neighbours, then popular train items, no repeats, cut to size."""
    lists = neighbour_lists(scores, size).withColumnRenamed("item_a", "last")
    j = rows.join(lists, "last", "left")
    items = F.slice(F.array_distinct(F.concat(F.coalesce("neighbours", F.array().cast("array<bigint>")), popular)), 1, size)
    return j.select("SessionID", "ItemID", "last", items.alias("items"))


def rank_quality(recs: DataFrame, model: str) -> DataFrame:
    """count, MRR@10, nDCG@10 and hit rate@20 of the row's own ItemID in its list."""
    rank = F.array_position("items", F.col("ItemID"))
    r = recs.select(F.when(rank > 0, rank).alias("rank"))
    return r.agg(
        F.count(F.lit(1)).cast("long").alias("count"),
        F.avg(F.when(F.col("rank") <= 10, 1.0 / F.col("rank")).otherwise(0.0)).alias("mrr_at_10"),
        F.avg(F.when(F.col("rank") <= 10, 1.0 / F.log2(F.col("rank") + 1.0)).otherwise(0.0)).alias("ndcg_at_10"),
        F.avg(F.when(F.col("rank") <= 20, 1.0).otherwise(0.0)).alias("hit_at_20"),
    ).select(F.lit(model).alias("model"), "*")
