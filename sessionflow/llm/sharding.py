"""Shards of bounded size by extendible hashing.

Every row has a 60-bit hash.  The directory is a binary tree over its leading bits: a bucket holds all rows
that share a prefix, and only a bucket over the byte limit is split on one more bit.  Bucket sizes come from
sums over ``STRIDE`` bits at a time, so one pass over the rows settles many levels and only rows of buckets
that are still too large are looked at again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.tables import stored, text_or_empty

STRIDE = 12
DEPTH = 60
#: The first 40 bits come from the id, the rest from the row's place: rows that share an id part only when they alone exceed the limit.
ID_BITS = -(1 << 24)


def hashed(docs: DataFrame, id_column: str, text_column: str, *carried: Column) -> DataFrame:
    spread = F.xxhash64(F.monotonically_increasing_id())
    return docs.select(
        F.col(id_column).alias("id"),
        F.octet_length(text_or_empty(text_column)).cast("long").alias("bytes"),
        F.xxhash64(F.col(id_column)).bitwiseAND(F.lit(ID_BITS)).bitwiseOR(spread.bitwiseAND(F.lit(~ID_BITS))).alias("hash"),
        *carried,
    )


def directory(rows: DataFrame, depth: int, limit: int) -> DataFrame:
    """(cell, depth, prefix, shard_bytes, shard_rows) of every prefix of ``depth`` bits that occurs in ``rows``.

    ``depth`` and ``prefix`` name the shallowest bucket around the cell that is within the limit; they are null
    where even the cell is over it.  A bucket with one row can't be split and counts as within.
    """
    cells = rows.groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth - STRIDE), F.lit(depth)))).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(cell, {depth} - depth)")
    )
    within = (F.sum("bytes") <= limit) | (F.sum("rows") <= 1) | F.lit(depth >= DEPTH) & (F.col("depth") == DEPTH)
    buckets = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"), within.alias("within"))
    found = F.min(F.when(F.col("within"), F.struct("depth", "prefix", "shard_bytes", "shard_rows"))).alias("found")
    return levels.select("cell", "depth", "prefix").join(buckets, ["depth", "prefix"]).groupBy("cell").agg(found).select("cell", "found.*")


def shard_documents(docs: DataFrame, limit: int, id_column: str = "doc_id", text_column: str = "text", *carried: Column) -> DataFrame:
    """One row per input row: id, bytes, shard, depth, shard_bytes, shard_rows, and the columns ``carried`` along.

    ``shard`` is ``s`` and the leading hash bits all its rows share.  No shard is over ``limit`` bytes of text
    but one that holds a single larger document.  A null text has no bytes; rows without id share a hash and
    part like repeated rows.  Other columns are not read.
    """
    open_rows, settled, depth = stored(hashed(docs, id_column, text_column, *carried), "shard-hashes", "zstd"), [], 0
    while True:
        depth += STRIDE
        celled = open_rows.withColumn("cell", F.expr(f"shiftrightunsigned(hash, {64 - depth})"))
        cells = stored(directory(celled, depth, limit), "shard-directory")
        settled.append(celled.join(cells.where("depth is not null"), "cell"))
        large = cells.where("depth is null").select("cell")
        if large.isEmpty():
            break
        open_rows = stored(celled.join(large, "cell", "left_semi").drop("cell"), "shard-hashes")
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    placed = reduce(DataFrame.unionByName, settled)
    return placed.select(
        F.col("id").alias(id_column), "bytes", F.concat(F.lit("s"), bits).alias("shard"), "depth", "shard_bytes", "shard_rows", *placed.columns[4 : 4 + len(carried)]
    )


def write_shards(docs: DataFrame, path: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write every row once as Parquet, one folder and one file for each shard, and return what ``shard_documents`` gives.

    The folders are named by the column ``shard``, with underscores behind it where the documents have a column of that name.
    """
    placed = shard_documents(docs, limit, id_column, text_column, F.struct("*").alias("row"))
    folder, taken = "shard", {c.lower() for c in docs.columns}
    while folder in taken:
        folder += "_"
    placed.select("row.*", F.col("shard").alias(folder)).repartition(folder).write.partitionBy(folder).parquet(path)
    return placed.drop("row")
