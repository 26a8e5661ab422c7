"""Passages of test sets in training documents, by Wu-Manber search over words.

The patterns are the windows of ``window`` consecutive words of each test item; an item with fewer is one shorter
window.  Windows of one length are searched together, with the text read by the place of a window's last word:

* The shift table maps every block of up to three words that some window holds to its least distance from a window's end.  A
  block that is in no window moves the search on by almost a whole window, so most words are never looked at.
* A block that ends a window leads to the bucket of the windows that end with it and begin as the text does there.
* These are compared word by word.

The windows' tables are broadcast.  Test sets are cut into blocks of ``BLOCK_WORDS`` words, and the documents are read once for
each block, so that a table's size does not depend on that of the test set.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 10
#: words of test items in one broadcast table
BLOCK_WORDS = 1 << 17
#: bytes of a document that are split into words at a time
PART_BYTES = 1 << 22
#: digits, letters and all characters beyond ASCII make words
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: for each byte, its lower case if it belongs to a word, else a space
LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


@dataclass
class WindowTable:
    """Search tables for windows of one length, each with the items that hold it."""

    length: int
    shifts: dict[bytes, int] = field(default_factory=dict)
    #: last block -> first block -> (window, items)
    buckets: dict[bytes, dict[bytes, list[tuple[list[bytes], set]]]] = field(default_factory=dict)

    @property
    def block(self) -> int:
        return min(3, self.length)

    @property
    def far(self) -> int:
        return self.length - self.block + 1

    def add(self, window: list[bytes], item: object) -> None:
        blocks = [b" ".join(window[k : k + self.block]) for k in range(self.far)]
        bucket = self.buckets.setdefault(blocks[-1], {}).setdefault(blocks[0], [])
        for known, items in bucket:
            if known == window:
                items.add(item)
                return
        bucket.append((window, {item}))
        for distance, block in enumerate(reversed(blocks)):
            self.shifts[block] = min(distance, self.shifts.get(block, distance))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(first word, items) of every window in the text."""
        shift, length, block, far = self.shifts.get, self.length, self.block, self.far
        end = length
        while end <= len(words):
            last = b" ".join(words[end - block : end])
            step = shift(last, far)
            if step:
                end += step
                continue
            start = end - length
            for window, items in self.buckets[last].get(b" ".join(words[start : start + block]), ()):
                if words[start:end] == window:
                    yield start, items
            end += 1


def window_tables(items: list[tuple[object, str]], window: int) -> list[WindowTable]:
    tables: dict[int, WindowTable] = {}
    for item, text in items:
        words = text.encode("utf-8", "surrogatepass").translate(LETTERS).split()
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            tables.setdefault(length, WindowTable(length)).add(words[start : start + length], item)
    return list(tables.values())


def word_parts(text: str, overlap: int) -> Iterator[tuple[int, list[bytes]]]:
    """(place of the first word, words) of a text's parts, each beginning with the last words of the one before."""
    data = text.encode("utf-8", "surrogatepass").translate(LETTERS)
    first, at, tail = 0, 0, []
    while at < len(data):
        end = data.find(b" ", at + PART_BYTES)
        words = tail + data[at : end if end >= 0 else len(data)].split()
        yield first, words
        tail = words[max(0, len(words) - overlap) :] if overlap else []
        first, at = first + len(words) - len(tail), end if end >= 0 else len(data)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [sum(len(words) for _, words in word_parts(text.as_py() or "", 0)) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["hash"], pa.array(counts, pa.int64())], ["id", "hash", "n_words"])


def search_text(text: str | None, tables: list[WindowTable], window: int) -> tuple[list[dict], set]:
    """(covered spans of words, items) of the windows in a text."""
    hits, found, spans = set(), set(), []
    for first, words in word_parts(text or "", window - 1):
        for table in tables:
            for start, items in table.occurrences(words):
                hits.add((first + start, first + start + table.length))
                found |= items
    for start, end in sorted(hits):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    return [{"start": a, "end": b} for a, b in spans], found


def test_blocks(tests: DataFrame, id_column: str, text_column: str, window: int) -> Iterator[list[tuple[object, str]]]:
    """The test items in blocks of some ``BLOCK_WORDS`` words; a longer item is cut into parts that share no window."""
    words = tests.select(F.col(id_column).alias("item"), F.regexp_extract_all(F.col(text_column), F.lit(WORD), F.lit(0)).alias("words")).where("size(words) > 0")
    size = 1 << 12
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(size))
    parts = words.select("item", F.explode(F.transform(starts, lambda k: F.array_join(F.slice("words", k + 1, F.lit(size + window - 1)), " "))).alias("part"))
    total = parts.agg(F.sum(F.size(F.split("part", " ")))).first()[0] or 0
    blocks = total // BLOCK_WORDS + 1
    for block in range(blocks):
        yield [tuple(r) for r in parts.where(F.pmod(F.xxhash64("item", "part"), F.lit(blocks)) == block).collect()]


def find_test_passages(
    docs: DataFrame, tests: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """One row per input row: id, n_words, n_hit, spans, items.

    ``spans`` are the ranges of words (from 0, end exclusive) that windows of test items cover, ``n_hit`` the words in them and ``items``
    the ids of these items.  A-Z count as lower case; all other ASCII characters but digits separate words.  A null or
    empty text has no words, and neither does such a test item, which then occurs nowhere.  Rows that repeat an id keep results
    of their own.  An item without id counts as one more item, null.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("hash", F.xxhash64("text"))
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    schema = StructType([rows.schema["id"], rows.schema["hash"], StructField("spans", ArrayType(span)), StructField("items", ArrayType(tests.schema[item_column].dataType))])
    hits = docs.sparkSession.createDataFrame([], schema)
    for block in test_blocks(tests, item_column, item_text_column, window):
        tables = docs.sparkSession.sparkContext.broadcast([vars(table) for table in window_tables(block, window)])  # plain values, which need no package on the workers

        def searched(batches: Iterator[pa.RecordBatch], shared=tables) -> Iterator[pa.RecordBatch]:
            tables = [WindowTable(**table) for table in shared.value]
            for batch in batches:
                at, spans, items = [], [], []
                for row, text in enumerate(batch["text"]):
                    covered, found = search_text(text.as_py(), tables, window)
                    if covered:
                        at.append(row)
                        spans.append(covered)
                        items.append(list(found))
                hit = batch.select(["id", "hash"]).take(pa.array(at, pa.int64()))
                span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                yield pa.RecordBatch.from_arrays([*hit.columns, pa.array(spans, pa.list_(span)), pa.array(items)], ["id", "hash", "spans", "items"])

        hits = hits.union(rows.select("id", "hash", "text").mapInArrow(searched, schema))
    # sets: rows that repeat id and text find the same
    found = hits.groupBy("id", "hash").agg(F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words")),
        lambda past, s: F.struct(F.greatest(past["end"], s["end"]).alias("end"), (past["words"] + F.greatest(s["end"] - F.greatest(s["start"], past["end"]), F.lit(0))).alias("words")),
    )["words"]
    counted = rows.select("id", "hash", "text").mapInArrow(count_words, StructType([rows.schema["id"], rows.schema["hash"], StructField("n_words", LongType())])).alias("rows")
    met = found.select("id", "hash", "spans", "items", covered.alias("n_hit")).alias("found")
    return counted.join(met, F.col("rows.id").eqNullSafe(F.col("found.id")) & (F.col("rows.hash") == F.col("found.hash")), "left").select(
        F.col("rows.id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array().cast(schema["spans"].dataType)).alias("spans"), F.coalesce("items", F.array().cast(schema["items"].dataType)).alias("items"),
    )
