"""Operators made of DataFrame functions alone, against plain Python over the same rows."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sessionflow.llm.exactdedup import exact_duplicates
from sessionflow.llm.mixing import mix_sources
from sessionflow.llm.sharding import shard_documents, write_shards

from .rows import ROWS, documents


@pytest.mark.parametrize("partitions", [1, 13])
def test_exact_duplicates_keep_the_smallest_id(spark, partitions):
    got = exact_duplicates(documents(spark).repartition(partitions), fan_in=2).collect()
    groups = defaultdict(list)
    for key, text, *_ in ROWS:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(key)
    want = []
    for text, keys in groups.items():
        first = min((k for k in keys if k is not None), default=None)
        want += [(k, first, len(keys), hashlib.sha256(text.encode()).hexdigest()) for k in keys]
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_shards_are_within_the_limit_and_split_no_further_than_needed(spark, tmp_path):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    limit = 5000
    got = shard_documents(docs, limit).collect()
    assert len(got) == 3000
    size = defaultdict(int)
    for r in got:
        size[r.shard] += r.bytes
    assert all(size[r.shard] == r.shard_bytes <= limit for r in got)
    for shard in size:  # the bucket before the last split was too large
        assert shard == "s" or sum(n for s, n in size.items() if s.startswith(shard[:-1])) > limit
    write_shards(docs, str(tmp_path / "shards"), limit)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 3000


def test_shards_split_repeated_rows(spark):
    same = spark.range(400).select(F.lit(5).cast("long").alias("doc_id"), F.lit("ten bytes!").alias("text"))
    got = shard_documents(same.union(spark.createDataFrame([(6, "y" * 2000), (7, None)], "doc_id long, text string")), 1000).collect()
    assert len(got) == 402
    assert all(r.shard_bytes <= 1000 or r.shard_rows == 1 for r in got)


def test_every_row_is_written_once(spark, tmp_path):
    docs = documents(spark)
    shards = write_shards(docs, str(tmp_path / "shards"), 200)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(repr, written.select(docs.columns).collect())) == sorted(map(repr, docs.collect()))
    assert Counter(r.shard for r in written.collect()) == Counter(r.shard for r in shards.collect())


def test_shards_of_documents_with_a_shard_column(spark, tmp_path):
    docs = documents(spark).withColumn("Shard", F.lit("mine"))
    assert write_shards(docs, str(tmp_path / "shards"), 200).count() == len(ROWS)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(repr, written.select(docs.columns).collect())) == sorted(map(repr, docs.collect()))


def filled(sizes: dict, weights: dict, most: int) -> dict:
    """Targets by handing out what is left by weight again and again."""
    target, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-6:
        open_sources = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        share = left / sum(weights[s] for s in open_sources)
        for s in open_sources:
            got = min(most * sizes[s] - target[s], share * weights[s])
            target[s] += got
            left -= got
    return target


def test_mix_reaches_its_targets(spark):
    names = ["a", "b", "c", "d", None]
    rows = [(k, "w " * (1 + k * k % 97), None, names[min(4, k % 11 // 2)]) for k in range(900)] + [(5000, "w " * 20, None, "tiny")]
    docs = documents(spark, rows)
    got = mix_sources(docs).collect()
    size, source = {k: len(t.split()) for k, t, *_ in rows}, {k: s for k, _, _, s in rows}
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r["size"] == size[r.doc_id] and 0 <= r.taken <= 3 * r["size"] and r.taken == r["size"] * r.copies
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = filled(sizes, {s: 1 + k % 3 for k, s in enumerate(order)}, 3)
    for s in sizes:
        assert targets[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= max(2, 0.001 * want[s])
    again = mix_sources(docs.repartition(5)).collect()
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in again}


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark)
    assert mix_sources(docs).count() == shard_documents(docs, 100).count() == len(ROWS)
    none = docs.limit(0)
    assert mix_sources(none).count() == shard_documents(none, 100).count() == exact_duplicates(none).count() == 0
