"""Exact deduplication by merging runs of text digests up a tree.

Each input partition is a run of (digest, smallest id, copies).  In every round ``fan_in`` neighbouring
runs are merged into one: entries with equal digest and length meet, the smallest id survives and the
copies add up.  A round is spread over the cluster by (run, digest), so no task ever holds a whole run,
and after log(partitions) rounds one run is left.

The way back follows the same tree: what the last run decided goes to the first-round runs and from there
to the rows, so the rows of a text with very many copies stay spread over the first-round runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.tables import SPACES, stored, text_or_empty

DIGEST = ["digest", "length"]


def digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, digest, length, run, place): SHA-256 and length of each text after every run of white space became one space."""
    text = F.regexp_replace(text_or_empty(text_column), SPACES, " ")
    return docs.select(
        F.col(id_column).alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.length(text).alias("length"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("place"),
    )


def merge_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """One round: runs ``fan_in * k .. fan_in * (k + 1) - 1`` become run ``k``."""
    return runs.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), *DIGEST).agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")
    )


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fan_in: int = 8) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    A null text counts as empty.  Of equal texts the row with the smallest id stays; a null id comes after
    all others, and of rows that repeat an id and a text one stays.  Other columns are not read.
    """
    rows = stored(digests(docs, id_column, text_column), "text-digests")
    last = rows.agg(F.max("run")).first()[0] or 0  # number of input partitions
    # ids first by being present, then by value, then by place, so that exactly one row of a group is the first
    first = F.struct(F.col("id").isNull().alias("missing"), F.col("id"), F.col("place"))
    runs = first_round = merge_runs(rows.select("run", *DIGEST, first.alias("first"), F.lit(1).cast("long").alias("copies")), fan_in)
    left = last // fan_in
    while left > 0:
        runs, left = merge_runs(runs, fan_in), left // fan_in
    decided = first_round.select("run", *DIGEST).join(runs.select(*DIGEST, "first", "copies"), DIGEST)
    return (
        rows.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        .join(decided, ["run", *DIGEST])
        .select(
            F.col("id").alias(id_column),
            F.col("first.id").alias("keep_id"),
            F.col("copies").alias("group_size"),
            (F.col("place") == F.col("first.place")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
