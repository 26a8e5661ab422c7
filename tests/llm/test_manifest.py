"""Merkle manifests against plain Python over the same rows."""

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sessionflow.llm import jobs
from sessionflow.llm.manifest import build_manifest, fold_path, path_digest, row_digest

from .rows import ROWS, documents


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last digest, and for each leaf what lies before and after its own digest on every level."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, place in enumerate(at):
            first = place - place % fanout
            paths[leaf].append(("".join(level[first:place]), "".join(level[place + 1 : first + fanout])))
            at[leaf] = place // fanout
        level = [sha(*level[k : k + fanout]) for k in range(0, len(level), fanout)]
    return level[0], paths


def manifest(rows: list[tuple], fanout: int) -> dict:
    """{leaf: (subroot, root, path)} of rows (id, tree, leaf)."""
    trees = defaultdict(list)
    for key, name, leaf in rows:
        trees[name].append((key is not None, key or 0, leaf))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = [tree([leaf for *_, leaf in sorted(trees[name])], fanout) for name in names]
    root, above = tree([subroot for subroot, _ in built], fanout)
    return {leaf: (subroot, root, path + up) for name, (subroot, paths), up in zip(names, built, above) for (*_, leaf), path in zip(sorted(trees[name]), paths)}


@pytest.mark.parametrize("fanout,levels,count", [(2, 1, 45), (2, 2, 33), (3, 1, 50), (2, 10, 20), (4, 2, 1)])
def test_manifest_equals_plain_trees(spark, fanout, levels, count):
    # one large tree and small ones, of which the sizes are no powers of the fanout
    rows = [(k * 7 % 101, None if k % 13 == 5 else "ab"[k % 17 == 3], sha(str(k))) for k in range(count)]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").withColumn("path", F.lit("a name of the input"))
    want = manifest(rows, fanout)
    found = build_manifest(leaves.repartition(3), fanout=fanout, levels=levels)
    got = found.select("row.doc_id", "leaf", "subroot", "root", "path", fold_path(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(got) == count
    for r in got:
        subroot, root, path = want[r.leaf]
        assert (r.subroot, r.root, [tuple(p) for p in r.path], r.folded) == (subroot, root, path, root)


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark)
    leaves = docs.select("*", row_digest("doc_id", "text", "lang").alias("leaf"))
    found = build_manifest(leaves, levels=1)
    got = found.select("row.doc_id", "leaf", "root", fold_path(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(got) == docs.count()
    assert all(r.folded == r.root for r in got) and len({r.root for r in got}) == 1
    again = build_manifest(leaves.repartition(5), levels=1)
    assert {r.root for r in again.select("root").collect()} == {got[0].root}
    assert build_manifest(leaves.limit(0)).count() == 0


def test_changed_documents_do_not_lead_to_the_root(spark, tmp_path):
    docs = documents(spark, [*ROWS, *[(k, f"text {k}", "en", "a") for k in range(40, 70)]]).withColumn("n_chars", F.when(F.col("source") == "a", F.length("text")).cast("long"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    part = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    rows = docs.collect()
    line = lambda r, more: sha(*map(part, (r.doc_id, r.source, r.lang, r.n_chars and r.n_chars + more, r.text)))
    want = manifest([(r.doc_id, r.lang, line(r, 0)) for r in rows], 2)
    changed = {line(r, 0): r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and r.n_chars is not None for r in rows}
    got = jobs.document_manifest(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and any(changed.values())
    for r in got:
        subroot, root, path = want[r.leaf]
        assert (r.subroot, r.root, r.proof_sha256) == (subroot, root, sha(*(a + b for a, b in path)))
        assert r.verified == (r.folded_root == root) == (not changed[r.leaf])
