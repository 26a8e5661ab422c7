"""The corpus operators over the stored documents, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.alignment import link_statistics
from sessionflow.llm.backoff import score_texts
from sessionflow.llm.bm25 import search
from sessionflow.llm.bpe import encode_texts, read_ranks
from sessionflow.llm.decontamination import find_test_passages
from sessionflow.llm.exactdedup import exact_duplicates
from sessionflow.llm.langid import identify_language
from sessionflow.llm.manifest import build_manifest, fold_path, path_digest, row_digest
from sessionflow.llm.mixing import mix_sources
from sessionflow.llm.quality import score_quality
from sessionflow.llm.secretscan import BASE_RULES, find_secrets
from sessionflow.llm.sharding import write_shards
from sessionflow.llm.simhash import near_duplicates
from sessionflow.llm.tables import read_documents, removed_at_end
from sessionflow.session import output_dir, scratch_path

SHARD_BYTES = 64 << 20
RANKS = "byte_bpe_multi_50k.tiktoken"
#: two tokenizers whose tokens are aligned
ALIGNED = ("byte_bpe_50k.json", "piece_bpe_32k.model")
#: texts with a lower probability of being good are rejected
LEAST_QUALITY = 0.5


def fold(parts: int) -> Column:
    """A fixed part of the documents, by the checksum of the id's digits."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS))


def document_shards(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the documents in shards of at most 64 MiB of text and return the shard of each.

    Without an output folder the shards are removed when the session ends.
    """
    docs, out = read_documents(spark, base_dir), out_dir or output_dir(spark)
    if out:
        return write_shards(docs, f"{out}/document_shards", SHARD_BYTES)
    path = scratch_path(spark, "document-shards")
    shards = write_shards(docs, path, SHARD_BYTES)
    removed_at_end(spark, path)
    return shards


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each text is good, and whether it stays."""
    return score_quality(read_documents(spark, base_dir)).select("doc_id", "quality", (F.col("quality") >= LEAST_QUALITY).alias("kept"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and component of near duplicates of every document."""
    return near_duplicates(read_documents(spark, base_dir))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three of four parts; the held-out part shows the accuracy."""
    return identify_language(read_documents(spark, base_dir), fold(4) == 2)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of secrets in every document, counted by base rule, with a digest of the base rules' spans."""
    found = find_secrets(read_documents(spark, base_dir))
    base = [rule.kind for rule in BASE_RULES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, base), digest, listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3 in turn."""
    return mix_sources(read_documents(spark, base_dir))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length and digest of every document's token ids, and the digest of what they decode to."""
    encoded = encode_texts(read_documents(spark, base_dir), tokenizer_ranks())
    return encoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_duplicates(read_documents(spark, base_dir))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a trigram model of six of seven parts."""
    return score_texts(read_documents(spark, base_dir), fold(7) == 2, order=3)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for the text of every hundredth document."""
    docs = read_documents(spark, base_dir)
    return search(docs, docs.where(F.col("doc_id") % 100 == 0))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prove every document against the root of a Merkle manifest, one tree per language.

    Every seventh document, by the checksum of its id, is checked with its noted length raised by one, as if someone had changed
    it: its path must not lead to the root.
    """
    digest = lambda n_chars: row_digest("doc_id", "source", "lang", n_chars, "text")
    changed = F.when(fold(7) == 0, digest(F.col("n_chars") + 1)).alias("changed")
    leaves = read_documents(spark, base_dir).select("doc_id", "lang", digest("n_chars").alias("leaf"), changed)
    folded = fold_path(F.coalesce("row.changed", "leaf"), F.col("path")).alias("folded_root")
    found = build_manifest(leaves).select("row.doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document, and how common these links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    return link_statistics(read_documents(spark, base_dir), *[os.path.join(folder, name) for name in ALIGNED])


def document_test_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document stand in passages of ten words that a benchmark item has too, and which items these are."""
    found = find_test_passages(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    items = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
