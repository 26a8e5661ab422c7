"""Interaction tables ``(SessionID, ItemID, Timestamp)``: mapping, de-duplication, recency and
support filters, time splits.

Counts are always taken with ``groupBy`` (partial aggregation before the shuffle, so a hot item
costs nothing extra) and applied with semi joins, which AQE turns into broadcast joins when the
count table is small and splits when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.times import day_plus_ms, epoch_ms_to_second, parse_iso_zoned

KEYS = ["SessionID", "ItemID"]


def from_view_log(view_log: DataFrame) -> DataFrame:
    """Shop view log: Timestamp = eventdate 00:00 UTC plus timeframe ms."""
    return view_log.select(
        F.col("session_id").alias("SessionID"),
        F.col("item_id").alias("ItemID"),
        day_plus_ms("eventdate", "timeframe").alias("Timestamp"),
    )


def from_article_clicks(clicks: DataFrame) -> DataFrame:
    """News clicks: Timestamp = click time (epoch ms) cut to whole seconds."""
    return clicks.select(
        F.col("session_id").alias("SessionID"),
        F.col("click_article_id").alias("ItemID"),
        epoch_ms_to_second("click_timestamp").alias("Timestamp"),
    )


def from_shop_clicks(clicks: DataFrame) -> DataFrame:
    """Shop click export: Timestamp = ISO-8601 UTC time with ms."""
    return clicks.select(
        F.col("session_id").alias("SessionID"),
        F.col("item_id").alias("ItemID"),
        parse_iso_zoned("click_time").alias("Timestamp"),
    )


def until(df: DataFrame, bound: str | None) -> DataFrame:
    """Keep rows strictly before an absolute bound (a timestamp literal), or all when None."""
    if bound is None:
        return df
    return df.filter(F.col("Timestamp") < F.lit(bound).cast("timestamp"))


def dedup_earliest(df: DataFrame, keys: list[str] = KEYS, ts: str = "Timestamp") -> DataFrame:
    """One row per key with its earliest timestamp (repeated rows collapse)."""
    return df.filter(F.col(ts).isNotNull()).groupBy(*keys).agg(F.min(ts).alias(ts))


def recency_filter(df: DataFrame, days: int, ts: str = "Timestamp") -> DataFrame:
    """Keep rows with ts >= max(ts) - days; the maximum is a scalar subquery, not a driver round trip."""
    latest = df.select(F.max(ts)).scalar()
    return df.filter(F.col(ts) >= latest - F.expr(f"INTERVAL {int(days)} DAYS"))


def support_filter(df: DataFrame, min_item: int, min_session: int) -> DataFrame:
    """Keep rows whose item has >= min_item rows and whose session >= min_session rows.

    Both counts come from the same input frame (one pass, not iterated to a fixed point).
    """
    items = df.groupBy("ItemID").count().filter(F.col("count") >= min_item).select("ItemID")
    sessions = df.groupBy("SessionID").count().filter(F.col("count") >= min_session).select("SessionID")
    return df.join(items, "ItemID", "left_semi").join(sessions, "SessionID", "left_semi")


def time_split(dedup: DataFrame, days_test: int, ts: str = "Timestamp") -> DataFrame:
    """split = 'test' when ts >= max(ts) - days_test (max over all rows), else 'train'."""
    latest = dedup.select(F.max(ts)).scalar()
    cut = latest - F.expr(f"INTERVAL {int(days_test)} DAYS")
    return dedup.withColumn("split", F.when(F.col(ts) >= cut, F.lit("test")).otherwise(F.lit("train")))


def known_new_test_rows(split: DataFrame) -> DataFrame:
    """Test rows whose item occurs in train and whose (session, item) is not a train row."""
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    return (
        test.join(train.select("ItemID").distinct(), "ItemID", "left_semi")
        .join(train.select(*KEYS), KEYS, "left_anti")
        .select("SessionID", "ItemID", "Timestamp")
    )


def split_item_coverage(split: DataFrame) -> DataFrame:
    """Items found only in train, only in test, or on both sides, with their row counts."""
    per_item = split.groupBy("ItemID").agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).alias("n_train"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).alias("n_test"),
    )
    sided = per_item.select(
        F.when(F.col("n_test") == 0, F.lit("train_only")).when(F.col("n_train") == 0, F.lit("test_only")).otherwise(F.lit("both")).alias("side"),
        (F.col("n_train") + F.col("n_test")).alias("n_rows"),
    )
    counts = sided.groupBy("side").agg(F.count(F.lit(1)).alias("items"), F.sum("n_rows").alias("rows"))
    all_sides = split.sparkSession.createDataFrame([(s,) for s in ("train_only", "test_only", "both")], "side string")
    return (
        all_sides.join(counts, "side", "left")
        .select("side", F.coalesce("items", F.lit(0)).cast("long").alias("items"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    )
