"""Reading documents, keeping intermediate tables, and the white space that separates words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.session import scratch_path

#: ASCII white space; everything between two runs of it is one word.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Cuts the lineage with files that survive a lost executor, and fixes what is computed once but read
    several times.  The folder is removed when the session ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", compression).parquet(path)
    removed_at_end(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def removed_at_end(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote under the checkpoint folder when the session ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def keyed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(key, row, text): each row as a whole, with a key that orders like its id, missing ones last.

    Rows without id, or with the id of another text, have keys of their own.  Only rows that repeat both id and text
    share one.
    """
    key = F.struct(F.col(id_column).isNull(), F.col(id_column), F.xxhash64(text_column))
    return docs.select(key.alias("key"), F.struct("*").alias("row"), F.col(text_column).alias("text"))


def rows_by_key(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Join ``found`` (key and more) to one row of each key in ``rows``.

    ``found`` grows with the documents and is merged rather than broadcast, which would take it through Spark's driver.
    """
    once = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.select("key", "row").join(found.hint("merge"), "key").withColumn("once", once).where("once = 1").drop("once")
