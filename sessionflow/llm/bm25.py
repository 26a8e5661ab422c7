"""Exact BM25 search with an inverted index in shards and block-max pruning.

Documents are indexed in shards of bounded size.  A shard keeps its documents in order of length and the
postings of every term.  The statistics in a score are those of the whole collection, so scores of different shards
compare and their best hits merge exactly.

In a shard, documents stand in blocks of ``BLOCK``.  Terms that many of them hold add little each, and the largest
part that each can add in a block bounds what they add to any document there.  A query first adds up its rarer
terms, whose postings are short.  Only where that sum and the block's bound together reach the k-th best score so
far, over all shards that the task has seen, are the common terms looked up.

Queries come in batches of bounded size, each a pass over the index.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_BYTES = 16 << 20
BATCH_TERMS = 4_000_000
BLOCK = 2
#: a term is common if at least one of so many documents of a shard holds it
COMMON = 16
#: queries whose bounds are computed together
CHUNK = 256
#: decimals of a score; documents with equal texts get equal scores whatever the order of summing
DECIMALS = 6
K1, B = 1.2, 0.75

INDEX = "ids array<bigint>, lengths binary, terms binary, starts binary, rows binary, counts binary, words long"


def terms_of(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """(hashes of the different words in order, how often each occurs, words); A-Z in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts))
    return hashes, np.fromiter(counts.values(), np.int32, len(counts)), len(words)


def index_shard(ids: list, found: list[tuple[np.ndarray, np.ndarray, int]]) -> dict:
    order = sorted(range(len(ids)), key=lambda k: found[k][2])
    found = [found[k] for k in order]
    rows = np.repeat(np.arange(len(found), dtype=np.int32), [len(f[0]) for f in found])
    hashes, counts = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
    by_term = np.argsort(hashes, kind="stable")
    terms, starts = np.unique(hashes[by_term], return_index=True)
    lengths = np.array([f[2] for f in found], np.int64)
    binary = {"lengths": lengths, "terms": terms, "starts": np.append(starts, len(rows)).astype(np.int64), "rows": rows[by_term], "counts": counts[by_term]}
    return {"ids": [ids[k] for k in order], **{k: v.tobytes() for k, v in binary.items()}, "words": int(lengths.sum())}


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each shard of up to ``SHARD_BYTES`` of text, or one larger text."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("ids", pa.list_(pa.int64())), *((c, pa.binary()) for c in ("lengths", "terms", "starts", "rows", "counts")), ("words", pa.int64())])
        ids, found, size = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                if ids and size + len(text or "") > SHARD_BYTES:
                    yield pa.RecordBatch.from_pylist([index_shard(ids, found)], schema)
                    ids, found, size = [], [], 0
                ids.append(key.as_py())
                found.append(terms_of(text))
                size += len(text or "")
        if ids:
            yield pa.RecordBatch.from_pylist([index_shard(ids, found)], schema)

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(build, INDEX)


@dataclass
class Batch:
    """Queries as places in a common vocabulary, with each term's weight."""

    ids: list
    vocabulary: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray | None = None
    mean_length: float = 1.0


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start to before its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Shard:
    """The postings of one shard that a batch of queries can use, with what each adds to a score, before the term's weight."""

    def __init__(self, row: dict, batch: Batch):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        terms, starts = read("terms", np.uint64), read("starts", np.int64)
        self.ids = np.array(row["ids"])
        at = np.minimum(np.searchsorted(terms, batch.vocabulary), len(terms) - 1) if len(terms) else np.zeros(len(batch.vocabulary), int)
        here = terms[at] == batch.vocabulary if len(terms) else np.zeros(len(at), bool)
        first, end = (np.where(here, starts[at + k] if len(terms) else 0, 0) for k in (0, 1))
        use = ranges(first, end)
        self.documents, self.first, self.end = len(self.ids), first, end
        rows, counts, lengths = read("rows", np.int32), read("counts", np.int32), read("lengths", np.int64)
        self.rows = rows
        self.parts = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[rows] / batch.mean_length))
        # common terms as columns of a table of all documents, with the largest part in each block
        common = np.flatnonzero((end - first) * COMMON >= self.documents)
        self.column = np.full(len(at), -1)
        self.column[common] = np.arange(len(common))
        self.blocks = -(-self.documents // BLOCK)
        self.common = np.zeros((self.blocks * BLOCK, len(common)))
        use = ranges(first[common], end[common])
        self.common[rows[use], np.repeat(np.arange(len(common)), (end - first)[common])] = self.parts[use]
        self.most = self.common.reshape(self.blocks, BLOCK, len(common)).max(1)

    def bounds(self, batch: Batch, queries: range) -> np.ndarray:
        """The most that common terms can add to each query in each block, queries x blocks."""
        terms = batch.terms[batch.starts[queries.start] : batch.starts[queries.stop]]
        query = np.repeat(np.arange(len(queries)), np.diff(batch.starts[queries.start : queries.stop + 1]))
        column = self.column[terms]
        weights = np.zeros((len(queries), self.most.shape[1]))
        weights[query[column >= 0], column[column >= 0]] = batch.weights[terms[column >= 0]]
        return weights @ self.most.T

    def best(self, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the documents that can be among the best ``k``, if others have ``least`` already."""
        column = self.column[terms]
        rare, common = column < 0, column[column >= 0]
        first, end = self.first[terms[rare]], self.end[terms[rare]]
        use = ranges(first, end)
        found = np.bincount(self.rows[use], np.repeat(weights[rare], end - first) * self.parts[use], self.documents)
        weights = weights[~rare]
        bound = found + np.repeat(bounds, BLOCK)[: self.documents] + 10.0**-DECIMALS
        hits, scores = np.zeros(0, int), np.zeros(0)
        # the most promising documents first: their scores rule out most of the others
        for size in (k, 8 * k, self.documents):
            more = np.flatnonzero(bound >= least)
            if len(more) > size:
                more = more[np.argpartition(-bound[more], size)[:size]]
            hits = np.concatenate([hits, more])
            scores = np.concatenate([scores, np.round(found[more] + self.common[more[:, None], common] @ weights, DECIMALS)])
            bound[more] = -1
            if len(scores) >= k:
                least = max(least, np.partition(scores, -k)[-k])
        good = (scores > 0) & (scores >= least)
        return self.ids[hits[good]], scores[good]


def query_batches(queries: DataFrame, id_column: str, text_column: str) -> Iterator[Batch]:
    """Queries with their terms, at most about ``BATCH_TERMS`` terms at a time."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms_of(text)[0] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([np.sort(f).tobytes() for f in found], pa.binary())], ["id", "terms"])

    rows = stored(queries.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(terms, "id long, terms binary"), "query-terms")
    batches = (rows.agg(F.sum(F.octet_length("terms"))).first()[0] or 0) // 8 // BATCH_TERMS + 1
    for k in range(batches):
        part = rows.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == k).toPandas()
        found = [np.frombuffer(x, np.uint64) for x in part["terms"]]
        if found:
            vocabulary, places = np.unique(np.concatenate(found), return_inverse=True)
            yield Batch(part["id"].tolist(), vocabulary, np.cumsum([0, *map(len, found)]), places)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` best documents for each query text, best first.

    Every different word of the query counts once; of equal scores the smaller id is first.  Documents that share
    no word with the query are no hits, so a null or empty text finds nothing and is never found.  Ids must be whole
    numbers; rows without id are left out.  Queries that repeat an id are one, with the first of their texts in order; documents that
    repeat an id are hits of their own.
    """
    spark = docs.sparkSession
    index = stored(build_index(docs.where(F.col(id_column).isNotNull()), id_column, text_column), "bm25-index")
    documents, words = index.agg(F.sum(F.size("ids")), F.sum("words")).first()
    results = []
    queries = queries.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.min(text_column).alias(text_column))
    for batch in query_batches(queries, id_column, text_column):
        batch.mean_length = max(1, words or 0) / max(1, documents or 0)
        batch.weights = term_weights(index, batch.vocabulary, documents or 0)
        shared = spark.sparkContext.broadcast(vars(batch))
        results.append(stored(index.mapInArrow(searcher(shared, k), "query_id long, doc_id long, score double"), "bm25-hits"))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    return reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def term_weights(index: DataFrame, vocabulary: np.ndarray, documents: int) -> np.ndarray:
    """The inverse document frequency of every term, from the documents of all shards."""
    shared = index.sparkSession.sparkContext.broadcast(vocabulary)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for terms, starts in zip(batch.column(0), batch.column(1)):
                terms, sizes = np.frombuffer(terms.as_py(), np.uint64), np.diff(np.frombuffer(starts.as_py(), np.int64))
                _, mine, theirs = np.intersect1d(shared.value, terms, assume_unique=True, return_indices=True)
                total[mine] += sizes[theirs]
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    found = index.select("terms", "starts").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    holding = np.zeros(len(vocabulary))
    holding[found["term"].to_numpy(int)] = found["n"].to_numpy(int)
    return np.log1p((documents - holding + 0.5) / (holding + 0.5))


def searcher(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch, best = Batch(**shared.value), {}
        for rows in batches:
            for row in range(rows.num_rows):
                shard = Shard(rows.slice(row, 1).to_pylist()[0], batch)
                for start in range(0, len(batch.ids), CHUNK):
                    queries = range(start, min(start + CHUNK, len(batch.ids)))
                    for q, bounds in zip(queries, shard.bounds(batch, queries)):
                        ids, scores = best.get(q, (np.zeros(0, np.int64), np.zeros(0)))
                        terms = batch.terms[batch.starts[q] : batch.starts[q + 1]]
                        more_ids, more = shard.best(terms, batch.weights[terms], bounds, k, scores[-1] if len(scores) == k else 0.0)
                        ids, scores = np.concatenate([ids, more_ids]), np.concatenate([scores, more])
                        first = np.lexsort((ids, -scores))[:k]
                        best[q] = ids[first], scores[first]
        for q, (ids, scores) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([batch.ids[q]] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["query_id", "doc_id", "score"])

    return run
