"""Supervised session table: ordered sessions, padded histories and candidate lists.

One window per session (one Exchange on SessionID, one sort) gives the position of each row and
the session's first ``n`` items; the history of a row is a slice of that bounded array, so the
cost is O(rows * n), not O(rows * session length).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.arrays import right_pad
from sessionflow.operators import interactions as I
from sessionflow.operators.ordering import global_row_number
from sessionflow.session import checkpoint_dir


def clean_interactions(df: DataFrame, days: int = 16, min_item: int = 5, min_session: int = 2) -> DataFrame:
    """Dedup to the earliest row per (session, item), recency filter, then one-pass support filters."""
    dedup = I.dedup_earliest(df)
    # the filtered frame feeds three branches (rows, item counts, session counts): checkpointed once to
    # the shared checkpoint folder instead of scanning and de-duplicating the log three times
    checkpoint_dir(df.sparkSession)
    recent = I.recency_filter(dedup, days).checkpoint(eager=True)
    return I.support_filter(recent, min_item, min_session)


def with_oldest_history(df: DataFrame, n: int = 10, pad: int = 0) -> DataFrame:
    """Add ``step`` (1-based position by (Timestamp, ItemID)) and ``ItemIDHistory`` (oldest-first mode).

    History of the row at step p: the first min(n, p-1) items of the session, reversed, right-padded.
    """
    ordered = Window.partitionBy("SessionID").orderBy("Timestamp", "ItemID")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_step = df.withColumn("step", F.row_number().over(ordered))
    with_head = with_step.withColumn("_head", F.collect_list(F.when(F.col("step") <= n, F.col("ItemID"))).over(whole))
    history = right_pad(F.reverse(F.slice("_head", 1, F.least(F.col("step") - 1, F.lit(n)))), n, F.lit(pad).cast("long"))
    return with_head.withColumn("ItemIDHistory", history).drop("_head")


# Ids of the permuted vocabulary in one row.
BLOCK_ITEMS = 4096


def candidate_lists(rows: DataFrame, vocabulary: DataFrame, list_size: int = 100, seed: int = 42, block: int = BLOCK_ITEMS) -> DataFrame:
    """Add ``AvailableItems`` = (list_size - 1) distinct vocabulary items other than ItemID, then ItemID.

    The vocabulary gets a dense index in a seeded hash order (a random permutation, numbered without a
    single-partition window) and is stored as arrays of ``block`` items, each going on with the first
    ``list_size`` of the next.  A row takes the items at ``list_size`` consecutive indexes from a seeded random
    start, which one array always holds; so each row joins one row, whatever the size of the vocabulary.
    """
    vocab = vocabulary.select(F.col("ItemID").alias("v_item")).distinct()
    indexed = global_row_number(vocab, [F.xxhash64(F.col("v_item"), F.lit(seed)), F.col("v_item")], "v_idx", start=0)
    size = indexed.count()
    if size == 0:
        return rows.withColumn("AvailableItems", F.array(F.col("ItemID")))
    drawn = min(list_size, size)
    # the first items follow the last ones once more, as the draw goes round
    round_trip = indexed.union(indexed.where(F.col("v_idx") < drawn).select("v_item", F.col("v_idx") + size))
    own = F.floor(F.col("v_idx") / block).cast("long")
    held = F.when((F.col("v_idx") % block < drawn) & (own > 0), F.array(own, own - 1)).otherwise(F.array(own))
    blocks = round_trip.select("v_idx", "v_item", F.explode(held).alias("_block")).groupBy("_block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("v_idx", "v_item"))), lambda s: s["v_item"]).alias("_items")
    )
    start = F.pmod(F.xxhash64("SessionID", "ItemID", F.lit(seed)), F.lit(size))
    picked = F.filter(F.slice("_items", (F.col("_start") % block + 1).cast("int"), drawn), lambda x: x != F.col("ItemID"))
    return (
        rows.withColumn("_start", start)
        .withColumn("_block", F.floor(F.col("_start") / block).cast("long"))
        .join(blocks, "_block")
        .withColumn("AvailableItems", F.concat(F.slice(picked, 1, list_size - 1), F.array(F.col("ItemID"))))
        .drop("_block", "_start", "_items")
    )


def supervised_sessions(
    interactions: DataFrame, days: int = 16, min_item: int = 5, n: int = 10, list_size: int = 100, seed: int = 42
) -> DataFrame:
    """The cleaned supervised session table.

    Columns: SessionID, ItemID, Timestamp, ItemIDHistory (oldest-first, 0-padded to n),
    AvailableItems (list_size - 1 drawn items, then ItemID), visit = 1.  The first row of every
    session is dropped (its history would be empty).
    """
    cleaned = clean_interactions(interactions, days, min_item, 2)
    hist = with_oldest_history(cleaned, n, 0).filter(F.col("step") >= 2)
    out = candidate_lists(hist, cleaned, list_size, seed)
    return out.select(
        "SessionID",
        "ItemID",
        "Timestamp",
        F.col("ItemIDHistory").cast("array<bigint>").alias("ItemIDHistory"),
        F.col("AvailableItems").cast("array<bigint>").alias("AvailableItems"),
        F.lit(1).alias("visit"),
    )
