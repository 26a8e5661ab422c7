"""Writers.

All writes go through Spark's file commit protocol with ``overwrite``: a job that stops half way
leaves no committed output, and rerunning it replaces the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Parquet table, replaced whole on rerun."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",") -> str:
    """CSV folder; array columns are written as JSON text so that they parse back with ``from_json``."""
    out = df
    for field in df.schema.fields:
        if field.dataType.typeName() in ("array", "struct", "map"):
            out = out.withColumn(field.name, F.to_json(F.col(field.name)))
    out.write.mode("overwrite").option("header", str(header).lower()).option("sep", sep).csv(path)
    return path


def write_lines(df: DataFrame, path: str, column: str) -> str:
    """Plain text file of one string column, one line per row, in the frame's order."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(path)
    return path


def write_json_reports(df: DataFrame, path: str, of: str) -> str:
    """Metric reports, one JSON object per row, in one file for each value of the column ``of``."""
    df.withColumn("report", F.col(of)).repartition("report").write.mode("overwrite").partitionBy("report").json(path)
    return path


def write_vectors_text(df: DataFrame, path: str, key: str = "item", vector: str = "vector") -> str:
    """Embedding matrix as tab-separated text: the key, then the vector's numbers, one row per line."""
    line = F.concat_ws("\t", F.col(key).cast("string"), F.array_join(F.transform(vector, lambda x: x.cast("string")), "\t"))
    df.filter(F.col(vector).isNotNull()).select(line.alias("value")).write.mode("overwrite").text(path)
    return path
