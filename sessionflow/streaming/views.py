"""Structured Streaming jobs over arriving view-log files.

Every job reads the view log with ``readStream`` (declared schema, file source).  Each micro-batch writes what it adds,
aggregated by key, to a folder of its own; reading the table merges the folders by key.  So a batch writes as much as
arrived, however large the table is, and late rows of any age just add to their key.

A batch that was stopped is run again by Spark with the same rows and the same id.  It replaces its own folder and looks
only at folders of earlier batches, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.times import day_plus_ms
from sessionflow.operators import interactions as I
from sessionflow.operators import pairs as P
from sessionflow.session import scratch_path
from sessionflow.sources.tables import SCHEMAS


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store what a batch adds in its own folder, in place of what a stopped run of the same batch has left there."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches, with the number of each one's ``batch``."""
    # an empty batch before the first one, so that there is always something to read
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch=-1")
    return spark.read.schema(f"{schema}, batch long").parquet(path)


def view_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The view log as a stream of rows from Parquet files under ``source``."""
    reader = spark.readStream.schema(SCHEMAS["view_log"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


INTERACTIONS_SCHEMA = "SessionID bigint, ItemID bigint, Timestamp timestamp, rows_seen bigint"


def merge_interactions(rows: DataFrame) -> DataFrame:
    """One row per (SessionID, ItemID): earliest Timestamp, summed rows_seen."""
    return rows.groupBy("SessionID", "ItemID").agg(F.min("Timestamp").alias("Timestamp"), F.sum("rows_seen").alias("rows_seen"))


def interactions_batch(views: DataFrame) -> DataFrame:
    time = day_plus_ms("eventdate", "timeframe").alias("Timestamp")
    return merge_interactions(views.select(F.col("session_id").alias("SessionID"), F.col("item_id").alias("ItemID"), time, F.lit(1).cast("long").alias("rows_seen")))


def run_view_interactions(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Deduplicated interaction table (earliest time, rows seen) maintained from the view stream."""
    _run(view_stream(spark, source, max_files), lambda batch, batch_id: write_batch(interactions_batch(batch), target, batch_id), checkpoint)
    return merge_interactions(read_batches(spark, target, INTERACTIONS_SCHEMA))


DAILY_SCHEMA = "eventdate date, item_id bigint, session_id bigint, views bigint"


def merge_daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("eventdate", "item_id", "session_id").agg(F.sum("views").alias("views"))


def run_daily_item_popularity(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Per (eventdate, item): distinct sessions and views, from the stream; late rows count on their own day.

    The table keeps one row per (day, item, session) with its view count, so distinct sessions stay exact under any
    batch split; the report is an aggregate over it.
    """
    one = F.lit(1).cast("long")
    _run(view_stream(spark, source, max_files), lambda batch, batch_id: write_batch(merge_daily(batch.withColumn("views", one)), target, batch_id), checkpoint)
    return merge_daily(read_batches(spark, target, DAILY_SCHEMA)).groupBy("eventdate", "item_id").agg(F.count(F.lit(1)).alias("sessions"), F.sum("views").alias("views"))


INCIDENCE_SCHEMA = "SessionID bigint, ItemID bigint"
#: one row for both orders of a pair, smaller item first
PAIRS_SCHEMA = "low bigint, high bigint, total_ocr_dupla bigint"


def pair_delta(base_incidence: DataFrame, batch_incidence: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New (session, item) rows of a batch and the pair counts they add, in up to two rows for a pair.

    A new item of a session pairs with the session's earlier items and with the other new items of the session; earlier
    pairs are already counted.
    """
    new = batch_incidence.distinct().join(base_incidence, ["SessionID", "ItemID"], "left_anti")
    old = base_incidence.join(new.select("SessionID").distinct(), "SessionID", "left_semi")
    ordered = lambda a, b: [F.least(a, b).alias("low"), F.greatest(a, b).alias("high")]
    new_old = new.join(old.withColumnRenamed("ItemID", "other"), "SessionID").select(*ordered("ItemID", "other"))
    new_new = P.pairs_once(new).select(*ordered("low", "high"), "total_ocr_dupla")
    return new, new_old.groupBy("low", "high").agg(F.count(F.lit(1)).alias("total_ocr_dupla")).unionByName(new_new)


def merge_pairs(rows: DataFrame) -> DataFrame:
    """(item_a, item_b, total_ocr_dupla) of both orders, with all pairs of an item_a in one place."""
    parts = P.task_parts(rows.sparkSession, 2 * rows.count())
    return P.both_orders(rows).repartition(parts, "item_a").groupBy("item_a", "item_b").agg(F.sum("total_ocr_dupla").alias("total_ocr_dupla"))


def run_item_pair_counts(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Co-session pair counts of items maintained from the view stream; the result equals the batch
    transition statistics over everything that arrived, whatever the batch split or order."""
    incidence, pairs = f"{target}/incidence", f"{target}/pairs"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("session_id").alias("SessionID"), F.col("item_id").alias("ItemID"))
        # items of a session are written once, by the batch that brings them first
        known = read_batches(spark, incidence, INCIDENCE_SCHEMA).where(F.col("batch") < batch_id).drop("batch")
        new, delta = pair_delta(known, rows)
        write_batch(delta, pairs, batch_id)
        write_batch(new, incidence, batch_id)

    _run(view_stream(spark, source, max_files), handle, checkpoint)
    return P.transition_probabilities(merge_pairs(read_batches(spark, pairs, PAIRS_SCHEMA).drop("batch")))


def run_pair_graph_window(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None, days: int = 16) -> DataFrame:
    """Filtered item-pair graph of the last ``days`` days, written anew to ``target/graph`` with every batch.

    A late view can change places in its session, leave the window or move its end back, and each shifts counts of many
    pairs.  So the interactions are kept batch by batch and the graph is computed from those inside the window.
    """
    interactions, graph = f"{target}/interactions", f"{target}/graph"
    so_far = lambda: window_graph(merge_interactions(read_batches(spark, interactions, INTERACTIONS_SCHEMA)), days)
    so_far().limit(0).write.mode("ignore").parquet(graph)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(interactions_batch(batch), interactions, batch_id)
        so_far().write.mode("overwrite").parquet(graph)

    _run(view_stream(spark, source, max_files), handle, checkpoint)
    return spark.read.parquet(graph)


def window_graph(interactions: DataFrame, days: int) -> DataFrame:
    timed = interactions.where(F.col("Timestamp").isNotNull()).drop("rows_seen")
    return P.pair_graph(I.recency_filter(timed, days))


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, f"stream-{name}")
    return f"{base}/table", f"{base}/checkpoint"


def _source(base_dir: str) -> str:
    """The folder's view-log file as a one-file glob (the file source watches globs and folders)."""
    return f"{base_dir.rstrip('/')}/view_log.parque[t]"


def stream_view_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the interaction stream over the folder's view log into a fresh target and return the table."""
    target, ckpt = _paths(spark, "interactions")
    return run_view_interactions(spark, _source(base_dir), target, ckpt)


def stream_daily_item_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily popularity stream over the folder's view log and return the report."""
    target, ckpt = _paths(spark, "daily")
    return run_daily_item_popularity(spark, _source(base_dir), target, ckpt)


def stream_item_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the pair-count stream over the folder's view log and return the pair statistics."""
    target, ckpt = _paths(spark, "pairs")
    return run_item_pair_counts(spark, _source(base_dir), target, ckpt)


def stream_pair_graph_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the pair-graph stream over the folder's view log and return the graph of the last 16 days."""
    target, ckpt = _paths(spark, "graph")
    return run_pair_graph_window(spark, _source(base_dir), target, ckpt)


# Reference SQL (DuckDB dialect) of the tables that the streams keep.

INTERACTIONS_SQL = """SELECT session_id AS SessionID, item_id AS ItemID, min(eventdate::TIMESTAMP + to_milliseconds(timeframe)) AS Timestamp,
       count(*) AS rows_seen FROM view_log GROUP BY 1, 2"""

DAILY_SQL = "SELECT eventdate, item_id, count(DISTINCT session_id) AS sessions, count(*) AS views FROM view_log GROUP BY 1, 2"
