"""Scoring texts with an n-gram language model, run as a weighted automaton with failure arcs.

A state is the longest run of last words, at most ``order - 1``, that the training texts hold.  A word has an arc
from a state if it followed there in training.  Its weight is the smoothed probability; without such an arc the
failure arc is taken: it costs the state's backoff weight and leads to the state without its first word.  The
empty state has an arc for every word.  A text is read once from left to right, carrying the state and adding up
the weights.

Probabilities are smoothed by Dirichlet priors: P(w | state) = (c(state w) + s P(w | shorter)) / (c(state) + s), and
for the empty state (c(w) + 1) / (N + V + 1).

The model is never in one place.  Texts are read in blocks of bounded size and kept as word numbers.  Each block lists the
n-grams it holds with their training counts, length by length.  The lists are added up in parts by n-gram hash, and every block gets back what
the others counted of its own n-grams, which are all the arcs its texts can take.  Most long n-grams occur in one block alone, so
most of these numbers are 0 and take next to no room.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from sessionflow.llm.tables import stored, text_or_empty

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 12 << 20
#: n-grams of several words are known by this many bits of their hashes, words by all 64
GRAM_BITS = 56
END = 0


class Grams:
    """The n-grams of a block of texts: each text is END, its words, END.

    ``lengths`` are the texts' tokens without the first END, ``words`` the hashes of all tokens in a row.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, order: int):
        self.lengths = lengths
        self.first = np.zeros(len(words), bool)
        self.first[np.cumsum(lengths + 1) - lengths - 1] = True
        #: for each length of n-grams the different ones in order, and for each token the place of the one that ends there
        self.keys, self.places = [], []
        ending = words
        for k in range(order):
            if k:
                longer = np.zeros_like(words)  # n-grams that would begin before the text are 0
                longer[1:] = np.where(ending[:-1] == 0, 0, mixed(ending[:-1], words[1:]))
                longer[self.first] = 0
                ending = longer
            keys, places = np.unique(ending >> np.uint64(64 - GRAM_BITS) if k else ending, return_inverse=True)
            self.keys.append(keys)
            self.places.append(places.astype(np.int32))

    def counts(self, training: np.ndarray) -> list[np.ndarray]:
        """How often the n-grams of each length occur in the texts where ``training`` is true."""
        # the END before a text is only a state to start from; END is counted where the text ends
        counted = np.repeat(training, self.lengths + 1) & ~self.first
        counts = [np.bincount(places[counted], minlength=len(keys)) for keys, places in zip(self.keys, self.places)]
        for keys, of in zip(self.keys, counts):
            of[keys == 0] = 0
        return counts


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def packed(numbers: np.ndarray) -> bytes:
    """How many numbers there are, then compressed the first bytes of all of them, their second bytes, and so on: most are 0."""
    planes = numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8) + pa.Codec("zstd").compress(planes, asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:8])
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8:], 8 * count, asbytes=True), np.uint8).reshape(8, count)
    return np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64)


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def part_starts(keys: np.ndarray, parts: int, bits: int) -> list[int]:
    """Where each of ``parts`` equal ranges of hashes begins in the sorted keys, and their end."""
    return [0, *np.searchsorted(keys, np.array([k * 2**bits // parts for k in range(1, parts)], np.uint64)).tolist(), len(keys)]


def number_words(names: list[str]):
    """One row for each block of up to some ``BLOCK_BYTES`` of text, at least one text: its texts as word numbers, and the words' hashes."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, kind = TaskContext.get().partitionId() << 32, 0, None
        ids, training, lengths, tokens, words, size = [], [], [], [], {b"": END}, 0

        def block() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            row = [pa.array([task + number]), pa.array([ids], pa.list_(kind)), pa.array([training], pa.list_(pa.bool_())), pa.array([lengths], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays([*row, pa.array([packed(np.concatenate(tokens))], pa.binary()), pa.array([hashes.tobytes()], pa.binary())], names)

        for batch in batches:
            kind = batch["id"].type
            for key, text, learned in zip(batch["id"], batch["text"], batch["training"]):
                text = text.as_py() or ""
                found = text.encode("utf-8", "surrogatepass").lower().split()
                tokens.append(np.fromiter([END, *(words.setdefault(w, len(words)) for w in found), END], np.int32, len(found) + 2))
                ids.append(key.as_py())
                training.append(learned.as_py())
                lengths.append(len(found) + 1)
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, training, lengths, tokens, words, size, number = [], [], [], [], {b"": END}, 0, number + 1
        if ids:
            yield block()

    return numbered


def grams_of(row: dict, order: int) -> tuple[Grams, np.ndarray]:
    """The n-grams of a block, and which of its texts are for training."""
    hashes = np.frombuffer(row["words"], np.uint64)
    return Grams(hashes[unpacked(row["tokens"]).astype(np.int32)], np.array(row["lengths"]), order), np.array(row["training"])


def list_grams(order: int, parts: int):
    """The different n-grams of each block with their training counts, by length and part of the hashes."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = batch.slice(row, 1).to_pylist()[0]
                grams, training = grams_of(block, order)
                for k, (keys, counts) in enumerate(zip(grams.keys, grams.counts(training))):
                    starts = part_starts(keys, parts, GRAM_BITS if k else 64)
                    cut = [(part, a, b) for part, (a, b) in enumerate(zip(starts, starts[1:])) if b > a]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([block["block"]] * len(cut)), pa.array([k] * len(cut), pa.int32()), pa.array([part for part, *_ in cut]),
                            pa.array([packed_keys(keys[a:b]) for _, a, b in cut], pa.binary()), pa.array([packed(counts[a:b]) for _, a, b in cut], pa.binary()),
                        ],
                        ["block", "order", "part", "keys", "counts"],
                    )

    return listed


def add_up(part: pa.Table) -> pa.Table:
    """What other blocks counted of the n-grams that each block listed, and this part's words and different words."""
    keys = [unpacked_keys(x.as_py()) for x in part["keys"]]
    counts = np.concatenate([unpacked(x.as_py()) for x in part["counts"]]).astype(np.int64)
    different, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(place, counts, len(different)).astype(np.int64)
    words = sums if part["order"][0].as_py() == 0 else sums[:0]
    others, ends = sums[place] - counts, np.cumsum([len(k) for k in keys])
    rest = [0] * (len(keys) - 1)
    return pa.table({
        "home": part["block"], "order": part["order"], "part": part["part"], "others": pa.array([packed(others[b - len(k) : b]) for k, b in zip(keys, ends)], pa.binary()),
        "tokens": pa.array([int(words.sum()), *rest], pa.int64()), "types": pa.array([int((words > 0).sum()), *rest], pa.int64()),
    })


def run_automaton(arcs: list[list[float]], failures: list[list[float]], last: int) -> float:
    """Read one text: ``arcs[d]`` has each token's weight from a state of ``d`` words, NaN if there is no arc; ``failures[d]`` that state's backoff."""
    total, state = 0.0, min(1, last)
    for token in range(len(arcs[0])):
        weight = arcs[state][token]
        while weight != weight:
            total += failures[state][token]
            state -= 1
            weight = arcs[state][token]
        total += weight
        if state < last:
            state += 1
    return total


def score_block(order: int, strength: float, tokens: int, types: int, id_column: str, kind: pa.DataType):
    def scored(block: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by([("order", "ascending"), ("part", "ascending")])
        block = block.to_pylist()[0]
        grams, training = grams_of(block, order)
        of = others["order"].to_numpy()
        counts = grams.counts(training)
        for k in range(order):
            counts[k] = counts[k] + np.concatenate([unpacked(others["others"][row].as_py()) for row in np.flatnonzero(of == k).tolist()]).astype(np.int64)
        at = np.flatnonzero(~grams.first)
        seen = [counts[k][grams.places[k][at]] for k in range(order)]
        smooth = (seen[0] + 1) / (tokens + types + 1)
        base = np.log10(smooth)
        arcs, failures = [base], [np.zeros(len(at))]
        for k in range(1, order):
            context = counts[k - 1][grams.places[k - 1][at - 1]].astype(np.float64)
            smooth = (seen[k] + strength * smooth) / (context + strength)
            arcs.append(np.where(seen[k] > 0, np.log10(smooth), np.nan))
            failures.append(np.log10(strength / (context + strength)))
        ends = np.cumsum(grams.lengths)
        starts = ends - grams.lengths
        scores = [run_automaton([x[a:b].tolist() for x in arcs], [x[a:b].tolist() for x in failures], order - 1) for a, b in zip(starts, ends)]
        return pa.table({
            id_column: pa.array(block["ids"], kind), "held_out": pa.array(~training), "n_tokens": pa.array(grams.lengths), "n_known": pa.array(np.add.reduceat((seen[0] > 0).astype(np.int64), starts)),
            "train_tokens": pa.array(np.full(len(starts), tokens)), "base_score": pa.array(np.add.reduceat(base, starts)), "score": pa.array(scores, pa.float64()),
        })

    return scored


def score_texts(docs: DataFrame, held_out: Column, order: int = 2, strength: float = 8.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the rows where ``held_out`` is false or null.  Tokens are the words, A-Z in lower case, and one end.
    ``base_score`` uses the empty state alone, ``score`` the whole model; both are log10 probabilities of the
    text.  A null text is empty: its only token is the end.  Other columns are not read.
    """
    if not 1 <= order <= 7:
        raise ValueError("order must be 1 to 7")
    training = ~F.coalesce(held_out, F.lit(False))
    texts = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"), training.alias("training"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    key = docs.schema[id_column]
    schema = StructType([
        StructField("block", LongType()), StructField("ids", ArrayType(key.dataType)), StructField("training", ArrayType(BooleanType())), StructField("lengths", ArrayType(LongType())),
        StructField("tokens", BinaryType()), StructField("words", BinaryType()),
    ])
    rows = stored(texts.mapInArrow(number_words(schema.names), schema), "numbered-texts")
    lists = rows.mapInArrow(list_grams(order, size // BLOCK_BYTES + 1), "block long, order int, part long, keys binary, counts binary")
    sums = stored(lists.groupBy("order", "part").applyInArrow(add_up, "home long, order int, part long, others binary, tokens long, types long"), "ngram-sums")
    tokens, types = (x or 0 for x in sums.agg(F.sum("tokens"), F.sum("types")).first())
    return (
        rows.groupBy("block")
        .cogroup(sums.select("home", "order", "part", "others").groupBy("home"))
        .applyInArrow(
            score_block(order, strength, tokens, types, id_column, to_arrow_type(key.dataType)),
            f"`{id_column}` {key.dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
