"""Global numbering without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one task.  Instead the frame is
range-partitioned and sorted by Spark, every row gets its partition id and its place inside the
partition, the per-partition row counts (one small row per partition) are turned into offsets, and
those offsets are broadcast back.  The sorted frame is checkpointed to the session's shared
checkpoint folder, so the partition layout the offsets refer to is fixed and lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.session import checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "row_idx", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... over the total order ``order`` (must be unique per row)."""
    checkpoint_dir(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_df = (
        df.sort(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    # one row per partition: the number of partitions bounds the size of what is broadcast
    offsets = per_part.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_first", "_offset")
    return (
        sorted_df.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + F.lit(start)).cast("long"))
        .drop("_part", "_mono", "_first", "_offset")
    )


def smallest(df: DataFrame, key: str, ties: list[str], n: int, accuracy: int = 10_000) -> DataFrame:
    """Exactly the ``n`` rows with the smallest ``key``, ties by the columns ``ties``; all rows if there are fewer.

    A quantile sketch gives a key that at least ``n`` rows reach and few more.  Only these are sorted.
    """
    rows = df.count()
    if rows <= n:
        return df
    # the sketch's rank may be off by rows / accuracy
    share = min(1.0, (n + 1) / rows + 2 / accuracy)
    limit = df.agg(F.percentile_approx(key, share, accuracy)).first()[0]
    return global_row_number(df.where(F.col(key) <= limit), [key, *ties], "_place").where(F.col("_place") <= n).drop("_place")
