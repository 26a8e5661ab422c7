"""Near-duplicate documents by SimHash fingerprints, found through Golay codes.

A fingerprint has 64 bits, one per bit position of the hashes of all word shingles: set where over half of
them have it set.  Two documents link if their fingerprints differ in at most ``BITS`` places.

Candidates share a key.  The fingerprint is cut into three segments of 22, 21 and 21 bits.  The Golay code has
4096 words of 23 bits, any two at least 7 apart.  A segment is decoded to every code word within 4 bits: the
nearest, and 5 more if that is 3 bits away.  Two segments that differ in up to 2 bits always share one of
these words.  Of 4 wrong bits, one segment has at most 2 and leaves at least two of the other segments' four
halves without any: take the segment with most wrong bits, or the next if that one has over 2.  So a key is
one segment's code word and two exact halves of the others, some 34 bits in all, and each pair within reach
shares at least one.  Candidates are checked bit by bit in the join, and a pair counts only under the first
segment and halves that hold for it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.components import connected
from sessionflow.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 4
SHINGLE = 4
SEED = 42
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator of the Golay code
GENERATOR = 0b110001110101
#: (first bit, bits) of the segments' halves
HALVES = [(0, 11), (11, 11), (22, 11), (33, 10), (43, 11), (54, 10)]
#: (segment, half, half): what the keys of each kind hold
TABLES = [(s, a, b) for s in range(3) for a, b in combinations([k for k in range(6) if k // 2 != s], 2)]


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed number; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return of(text)


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """(check bits of 12 data bits, error patterns of each syndrome with up to 4 bits; -1 fills up to 6)."""
    checks = np.zeros(4096, np.int64)
    for data in range(4096):
        rest = data << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GENERATOR << (bit - 11)
        checks[data] = rest
    patterns, filled = np.full((2048, 6), -1, np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        for places in combinations(range(23), weight):
            error = sum(1 << p for p in places)
            syndrome = checks[error >> 11] ^ (error & 2047)
            patterns[syndrome, filled[syndrome]] = error
            filled[syndrome] += 1
    return checks, patterns


def golay_keys(prints: np.ndarray, checks: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every key of every fingerprint."""
    prints = prints.view(np.uint64)
    half = [(prints >> np.uint64(at) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in HALVES]
    decoded = []
    for s in range(3):
        segment = half[2 * s] | half[2 * s + 1] << 11
        errors = patterns[checks[segment >> 11] ^ (segment & 2047)]
        row, place = np.nonzero(errors >= 0)
        decoded.append((row, (segment[row] ^ errors[row, place]) >> 11))
    rows = [decoded[s][0] for s, _, _ in TABLES]
    keys = [((table << 12 | decoded[s][1]) << 11 | half[a][row]) << 11 | half[b][row] for table, ((s, a, b), row) in enumerate(zip(TABLES, rows))]
    return np.concatenate(rows), np.concatenate(keys)


def first_table(differing: Column) -> Column:
    """The first of ``TABLES`` in which two fingerprints with these differing bits share a key."""

    def bits(*halves: int) -> Column:
        mask = sum(((1 << size) - 1) << at for at, size in (HALVES[k] for k in halves))
        return differing.bitwiseAND(F.lit(mask - (mask >> 63 << 64)))

    return F.coalesce(*[F.when((bits(a, b) == 0) & (F.bit_count(bits(2 * s, 2 * s + 1)) <= 2), F.lit(k)) for k, (s, a, b) in enumerate(TABLES)])


def links(prints: DataFrame, bits: int = BITS) -> DataFrame:
    """(a, b): pairs of different fingerprints in ``prints.print`` that differ in up to ``bits`` <= 4 places."""
    if bits > BITS:
        raise ValueError(f"the keys find fingerprints that differ in up to {BITS} bits")
    code = prints.sparkSession.sparkContext.broadcast(golay_tables())

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 4096):
                part = values[at : at + 4096]
                rows, keys = golay_keys(part, *code.value)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows])], ["key", "print"])

    keys = prints.select("print").mapInArrow(keyed, "key long, print long")
    a, b = keys.select("key", F.col("print").alias("a")), keys.select("key", F.col("print").alias("b"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(differing) <= bits) & (F.shiftright("key", 34) == first_table(differing))
    return a.join(b.hint("merge"), "key").where(near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that links lead to, the document's own included.  Texts without words,
    null ones too, have the fingerprint 0 and are linked like any other.  Documents without id take part; a
    component of only such has none.  Other columns are not read.
    """
    rows = stored(docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle).alias("print")), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected(links(prints, bits))
    prints = prints.join(roots.select(F.col("node").alias("print"), "root").hint("merge"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = prints.groupBy("root").agg(F.min("first").alias("component_id"))
    found = prints.join(smallest.hint("merge"), "root").select("print", "component_id")
    return rows.join(found.hint("merge"), "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
