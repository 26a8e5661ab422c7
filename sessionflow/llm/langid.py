"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts up to ``DEPTH`` bytes long, with the bytes that followed each in its
training texts.  A byte costs the bits an arithmetic coder would need: from the longest context known, or, if
that context has not seen it, an escape (as likely as the number of different bytes seen there) and then the
cost in the next shorter one, without the bytes already ruled out.  The statistics are frozen after training, so
the cost of a byte after a context is a fixed number and the trees become one table, read once per byte.  The
language that codes the whole text in fewest bits wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.buffers import before, text_bytes, windows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEPTH = 3
UNKNOWN = "und"


@dataclass
class Model:
    languages: list[str]
    #: byte to symbol; bytes never seen in training share symbol 0, which stands for no byte too
    symbols: np.ndarray
    #: three symbols to a row of ``bits``
    contexts: np.ndarray
    #: cost of each symbol after each context, by language
    bits: np.ndarray


def followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count (language, four bytes) over whole texts."""
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        for k, language in enumerate(languages.dictionary.to_pylist()):
            data, offsets = text_bytes(batch.column(1).filter(pa.compute.equal(languages.indices, k)))
            data = data.astype(np.uint32)
            for first, end, _, _ in windows(offsets):
                grams = data[first:end].copy()
                inside = np.ones(end - first, bool)
                for back in range(1, DEPTH + 1):
                    past = before(data, offsets, first, end, back, 256)
                    inside &= past < 256
                    grams |= past << np.uint32(8 * back)
                keys, counts = np.unique(grams[inside], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def costs(counts: np.ndarray, shorter: np.ndarray, rest: np.ndarray, suffix: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
    """(bits of a symbol after a context, bits after an escape from it), contexts x symbols.

    ``counts``: of the contexts; ``shorter``: of the next shorter ones; ``rest``: bits after an escape from those;
    ``suffix``: the shorter context of each context.
    """
    seen = counts > 0
    lower, below = shorter[suffix], rest[suffix]
    left = np.where(seen, 0, lower)
    total, kinds = left.sum(-1, keepdims=True), (left > 0).sum(-1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        after = np.where(lower > 0, np.log2((total + kinds) / lower), np.where(kinds > 0, np.log2((total + kinds) / kinds), 0) + below)
        total, kinds = counts.sum(-1, keepdims=True), seen.sum(-1, keepdims=True)
        bits = np.where(seen, np.log2((total + kinds) / counts), np.log2((total + kinds) / kinds) + after)
    return bits, after


def language_model(languages: list[str], of: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> Model:
    """The cost table from the counts of (language, four bytes)."""
    parts = np.stack([grams >> shift & 255 for shift in (24, 16, 8, 0)])
    known = np.unique(parts)
    symbols = np.zeros(256, np.int32)
    symbols[known] = np.arange(1, len(known) + 1)
    size = len(known) + 1
    a, b, c, s = symbols[parts].astype(np.int64)
    deep, row = np.unique((a * size + b) * size + c, return_inverse=True)
    pairs = size * size
    table = np.zeros((pairs + len(deep), size, len(languages)), np.float32)
    for k in range(len(languages)):
        mine = of == k
        three = np.zeros((len(deep), size))
        np.add.at(three, (row[mine], s[mine]), counts[mine])
        two = np.zeros((pairs, size))
        np.add.at(two, deep % pairs, three)
        one = two.reshape(size, size, size).sum(0)
        none = one.sum(0, keepdims=True)
        kinds, total = (none > 0).sum(), none.sum()
        rest = np.full((1, size), np.log2(256 - kinds + (kinds == 256)))
        with np.errstate(divide="ignore"):
            bits = np.where(none > 0, np.log2((total + kinds) / none), np.log2((total + kinds) / kinds) + rest)
        for level, shorter, suffix in ((one, none, np.zeros(size, int)), (two, one, np.arange(pairs) % size), (three, two, deep % pairs)):
            own, after = costs(level, shorter, rest, suffix)
            bits, rest = np.where(level.sum(-1, keepdims=True) > 0, own, bits[suffix]), after
            if level is not one:
                table[slice(0, pairs) if level is two else slice(pairs, None), :, k] = bits
    contexts = np.tile(np.arange(pairs, dtype=np.int32), size)
    contexts[deep] = pairs + np.arange(len(deep))
    return Model(languages, symbols, contexts, table)


def text_bits(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bits of every whole text in every language."""
    out, size = np.zeros((len(offsets) - 1, len(model.languages))), model.bits.shape[1]
    symbols = model.symbols[data]
    for first, end, texts, starts in windows(offsets, 1 << 18):
        near, mid, far = (before(symbols, offsets, first, end, back, 0) for back in (1, 2, 3))
        each = model.bits[model.contexts[(far * size + mid) * size + near], symbols[first:end]]
        out[texts] += np.add.reduceat(each, starts, axis=0, dtype=np.float64)
    return out


def train(labelled: DataFrame, id_column: str, text_column: str, lang_column: str, per_language: int) -> Model | None:
    """Fit on about ``per_language`` texts of each language, those whose id has the smallest hashes."""
    share = {r[0]: min(1.0, per_language / r[1]) for r in labelled.groupBy(lang_column).count().collect()}
    if not share:
        return None
    limit = F.create_map([F.lit(x) for pair in share.items() for x in pair])[F.col(lang_column)]
    sample = labelled.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < limit * (1 << 20)).select(lang_column, text_column)
    grams = sample.mapInArrow(followers, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if grams.empty:
        return None
    grams = grams.sort_values(["lang", "gram"])
    languages = sorted(grams["lang"].unique())
    return language_model(languages, np.searchsorted(languages, grams["lang"].to_numpy(str)), grams["gram"].to_numpy(), grams["n"].to_numpy())


def identify_language(
    docs: DataFrame, held_out: Column, per_language: int = 4000, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """One row per input row: id, held_out, lang_pred, score.

    Learns from rows with a language where ``held_out`` is false or null, which count as false, at most about ``per_language`` texts of each;
    the number of languages is taken to be small.  ``score`` is the probability of the language given the
    text, if all are equally likely before.  A null text, one without letters, and any text when there is nothing
    to learn from gets ``und`` and 0.  Other columns are not read.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    model = train(docs.where(~held_out & F.col(lang_column).isNotNull()), id_column, text_column, lang_column, per_language)
    rows = docs.select(F.col(id_column), held_out.alias("held_out"), F.col(text_column).alias("text"), F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if model is None:
        return rows.select(id_column, "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(**shared.value)
        for batch in batches:
            bits = text_bits(model, *text_bytes(batch.column(2)))
            best = bits.argmin(1)
            score = 1 / np.exp2(np.clip(bits.min(1, keepdims=True) - bits, -1000, 0)).sum(1)
            letters = batch.column(3).to_numpy(zero_copy_only=False)
            names = np.where(letters, np.array(model.languages, object)[best], UNKNOWN)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0))], [id_column, "held_out", "lang_pred", "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{id_column}` {kind}, held_out boolean, lang_pred string, score double")
