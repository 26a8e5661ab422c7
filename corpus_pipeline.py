"""From raw documents to token ids: reject bad texts, drop copies and near copies, mix the sources, encode.

Each stage takes the documents that the one before it kept and gives back documents with the same columns;
the last gives the token ids.  Rows that repeat both id and text are one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import jobs
from sessionflow.llm.bpe import encode_texts
from sessionflow.llm.exactdedup import exact_duplicates
from sessionflow.llm.mixing import mix_sources
from sessionflow.llm.quality import score_quality
from sessionflow.llm.simhash import near_duplicates
from sessionflow.llm.tables import keyed, read_documents, rows_by_key, stored


def reject_bad_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the texts that the quality scorer takes for bad."""
    score = "quality" + "_" * max(map(len, docs.columns))  # longer than any column of the documents
    return score_quality(docs, score_column=score).where(F.col(score) >= jobs.LEAST_QUALITY).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of all whose texts are equal but for white space."""
    rows = keyed(docs)
    kept = exact_duplicates(rows, id_column="key").where("kept").select("key")
    return rows_by_key(rows, kept).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rows = keyed(docs)
    kept = near_duplicates(rows, id_column="key").where("key = component_id").select("key").distinct()
    return rows_by_key(rows, kept).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    rows = keyed(docs).withColumn("source", F.col("row.source"))
    copies = mix_sources(rows, id_column="key").groupBy("key").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    return rows_by_key(rows, copies).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit numbers."""
    encoded = encode_texts(docs, jobs.tokenizer_ranks())
    return encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("reject_bad_texts", reject_bad_texts),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
