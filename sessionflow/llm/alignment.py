"""Alignment of two tokenizers' tokens over the same texts.

Tokens of both sides are laid over the bytes of " " + text.  Two tokens are linked if their bytes overlap, and where tokens
of both sides end together the text is cut, so that between two cuts lies a group of tokens that say the same.

Texts are merged in lockstep.  One vector holds each text's current token on side A, another those on side B.  A step emits
the link between both, a cut where both end together, and moves on whichever ends first; texts that are through leave the vectors.
A long text is read in several places at once, each beginning at a cut, so that it does not keep the others waiting.

``link_statistics`` also weighs each link by how often the corpus links these two ids.  Texts are taken in chunks of
bounded size.  A chunk lists its different pairs of ids once, with their number; these are added up over the corpus and the sums go
back to the chunk, where each text's links point into the list.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from sessionflow.llm.tables import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: bytes of text that are aligned together
CHUNK_BYTES = 2 << 20
#: tokens of words that a worker remembers
KNOWN_TOKENS = 1 << 21
#: tokens after which a text is read in one more place
LANE = 512
#: a single space: byte-level tokens never reach across its left end, and those of side B are checked not to
BREAK = re.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Words:
    """The tokens of both sides for text between single spaces, which both read as " " + text wherever it stands.

    Words come again and again, so each is tokenized once for as long as the worker remembers it.
    """

    def __init__(self, a: bytes, b: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        import sentencepiece
        from tokenizers import Tokenizer

        self.tokenizer, self.pieces = Tokenizer.from_str(a.decode()), sentencepiece.SentencePieceProcessor(model_proto=b)
        self.tokenizer.encode_special_tokens = True
        letters = byte_letters()
        entries = [self.tokenizer.id_to_token(k) or "" for k in range(self.tokenizer.get_vocab_size())]
        pieces = [self.pieces.id_to_piece(k) for k in range(self.pieces.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the second tokenizer has tokens of several words")
        bytes_a = [bytes(letters[c] for c in e) if all(c in letters for c in e) else e.encode() for e in entries]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
        self.bytes = (bytes_a, bytes_b)
        self.sizes = [np.fromiter(map(len, side), np.int64, len(side)) for side in self.bytes]
        width = len(str(max(map(len, self.bytes)))) + 1
        #: ids as text with the mark that follows: within a group, and at the end of its side
        self.labels = [np.array([[b"%d," % k, b"%d%s" % (k, last)] for k in range(len(side))], f"S{width}") for side, last in zip(self.bytes, (b"|", b";"))]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int32), np.zeros(0, np.int32)]
        self.ends = [np.zeros(1, np.int64), np.zeros(1, np.int64)]
        self.whole = np.zeros(0, bool)

    def learn(self, words: list[str]) -> None:
        sides = [[x.ids for x in self.tokenizer.encode_batch([" " + w for w in words], add_special_tokens=False)], self.pieces.encode(words, num_threads=1)]
        whole = np.ones(len(words), bool)
        for k, found in enumerate(sides):
            entry = self.bytes[k].__getitem__
            whole &= np.fromiter((b"".join(map(entry, ids)) == b" " + w.encode("utf-8", "surrogatepass") for ids, w in zip(found, words)), bool, len(words))
            flat = np.fromiter(chain.from_iterable(found), np.int32)
            self.ids[k] = np.concatenate([self.ids[k], flat])
            self.ends[k] = np.concatenate([self.ends[k], self.ends[k][-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        self.whole = np.concatenate([self.whole, whole])

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """(ids, starts) for both sides: all texts' ids in a row, and where each text begins, and the end."""
        if len(self.ids[0]) > KNOWN_TOKENS:
            self.forget()
        numbers, known = self.numbers, len(self.numbers)
        words = [[numbers.setdefault(w, len(numbers)) for w in BREAK.split(text)] if text else [] for text in texts]
        new = list(islice(numbers, known, None))
        for at in range(0, len(new), 1 << 14):
            self.learn(new[at : at + (1 << 14)])
        counts = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.fromiter(chain.from_iterable(words), np.int64, counts.sum())
        text = np.repeat(np.arange(len(texts)), counts)
        changed = np.zeros(len(texts), bool)
        changed[text[~self.whole[flat]]] = True
        kept = ~changed[text]
        flat, text = flat[kept], text[kept]
        ids, starts = [], []
        for side, ends in zip(self.ids, self.ends):
            sizes = ends[flat + 1] - ends[flat]
            to = np.cumsum(sizes)
            ids.append(side[np.repeat(ends[flat + 1] - to, sizes) + np.arange(sizes.sum())].astype(np.int64))
            starts.append(np.concatenate([[0], np.cumsum(np.bincount(text, sizes, len(texts)).astype(np.int64))]))
        return ids, starts


@lru_cache(maxsize=1)
def load_words(a: bytes, b: bytes) -> Words:
    return Words(a, b)


def merge_in_lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """(A token, B token) of every link and of every cut.

    ``ends`` are the tokens' last bytes over all texts in a row, ``starts`` each text's first token.
    """
    a, b = further_starts(ends_a, ends_b, starts_a, starts_b)
    stop = np.append(a[1:], len(ends_a))
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cuts.append((a[cut], b[cut]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    joined = lambda pairs, side: np.concatenate([p[side] for p in pairs]) if pairs else np.zeros(0, np.int64)
    return joined(links, 0), joined(links, 1), joined(cuts, 0), joined(cuts, 1)


def further_starts(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' first tokens, and about every ``LANE`` tokens the first ones after a place where both sides end."""
    near = np.arange(0, len(ends_a), LANE)[:, None] + np.arange(32)
    near = near[near[:, -1] < len(ends_a)]
    if not len(near):
        return starts_a, starts_b
    met = np.minimum(np.searchsorted(ends_b, ends_a[near]), len(ends_b) - 1)
    both = ends_b[met] == ends_a[near]
    row, place = np.flatnonzero(both.any(axis=1)), both.argmax(axis=1)[both.any(axis=1)]
    a, first = np.unique(np.concatenate([starts_a, near[row, place] + 1]), return_index=True)
    b = np.concatenate([starts_b, met[row, place] + 1])[first]
    inside = a < len(ends_a)
    return a[inside], b[inside]


@dataclass
class Aligned:
    """The tokens of a chunk's texts, in the order of the texts; ``*_starts`` has for each text where its part begins, and the end."""

    a: np.ndarray
    b: np.ndarray
    a_starts: np.ndarray
    b_starts: np.ndarray
    #: links as places of tokens, in order
    link_a: np.ndarray
    link_b: np.ndarray
    link_starts: np.ndarray
    #: places after the last token of each group
    cut_a: np.ndarray
    cut_b: np.ndarray
    group_starts: np.ndarray


def align_chunk(texts: list[str], words: Words) -> Aligned:
    (a, b), (a_starts, b_starts) = words.tokens(texts)
    filled = np.diff(a_starts) > 0
    link_a, link_b, cut_a, cut_b = merge_in_lockstep(np.cumsum(words.sizes[0][a]), np.cumsum(words.sizes[1][b]), a_starts[:-1][filled], b_starts[:-1][filled])
    ends_group = np.zeros((2, max(len(a), len(b)) + 1), bool)
    ends_group[0, cut_a + 1] = ends_group[1, cut_b + 1] = True
    cut_a, cut_b = map(np.flatnonzero, ends_group)
    # every link moves one side on, and every cut both: that gives each link's place in the text
    groups_before = np.cumsum(ends_group[0])
    group_starts = groups_before[a_starts]
    place = link_a + link_b - groups_before[link_a]
    ordered = np.empty((2, len(place)), np.int64)
    ordered[:, place] = link_a, link_b
    return Aligned(a, b, a_starts, b_starts, *ordered, a_starts + b_starts - group_starts, cut_a, cut_b, group_starts)


def written_groups(aligned: Aligned, words: Words) -> Iterator[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    out = np.zeros(len(aligned.a) + len(aligned.b), words.labels[0].dtype)
    # a token stands behind those of its own side before it and the other side's of all groups before
    before = np.concatenate([[0], aligned.cut_b]), aligned.cut_a
    for ids, cuts, labels, others in zip((aligned.a, aligned.b), (aligned.cut_a, aligned.cut_b), words.labels, before):
        last = np.zeros(len(ids), np.int64)
        last[cuts - 1] = 1
        if len(ids):
            out[np.arange(len(ids)) + others[np.cumsum(last) - last]] = labels[ids, last]
    bounds = aligned.a_starts + aligned.b_starts
    for start, end in zip(bounds, bounds[1:]):
        yield out[start:end].tobytes().translate(None, b"\0")[:-1]


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """(ids, texts) of up to some ``CHUNK_BYTES`` of text, at least one."""
    ids, texts, size, kind = [], [], 0, None
    for batch in batches:
        kind = batch.column(0).type
        for key, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py() or ""
            ids.append(key.as_py())
            texts.append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield pa.array(ids, kind), texts
                ids, texts, size = [], [], 0
    if ids:
        yield pa.array(ids, kind), texts


def tokenizer_files(spark, a: str, b: str):
    """The two files' contents, broadcast: vocabularies of some megabytes."""
    contents = []
    for path in (a, b):
        with open(path, "rb") as file:
            contents.append(file.read())
    return spark.sparkContext.broadcast(tuple(contents))


def align_texts(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, a_ids, b_ids, a_ends, b_ends.

    ``a_ends`` and ``b_ends`` say how many tokens of each side lie before the end of each group.  ``tokenizer_a`` is a byte-level BPE file of
    the tokenizers library, ``tokenizer_b`` a sentencepiece model.  A text that is null, empty or changed by one of them has no tokens.
    """
    files = tokenizer_files(docs.sparkSession, tokenizer_a, tokenizer_b)
    columns = ["a_ids", "b_ids", "a_ends", "b_ends"]
    schema = StructType([docs.schema[id_column], *[StructField(c, ArrayType(IntegerType())) for c in columns]])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in chunks(batches):
            found = align_chunk(texts, load_words(*files.value))
            groups = found.group_starts
            per_text = lambda values, starts: pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))
            ends = lambda cuts, starts: per_text(cuts - np.repeat(starts[:-1], np.diff(groups)), groups)
            arrays = [per_text(found.a, found.a_starts), per_text(found.b, found.b_starts), ends(found.cut_a, found.a_starts), ends(found.cut_b, found.b_starts)]
            yield pa.RecordBatch.from_arrays([ids, *arrays], schema.names)

    return docs.select(id_column, text_column).mapInArrow(aligned, schema)


def packed(numbers: np.ndarray) -> bytes:
    """Small numbers: their low bytes, then their next ones, compressed."""
    return pa.Codec("zstd").compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True)


def unpacked(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.Codec("zstd").decompress(data, 4 * count, asbytes=True), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def link_statistics(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    A pair of ids counts once for every link between them in the corpus.  ``count_sum`` adds up these counts over the text's links, ``n_best``
    is how many links have the highest count of their B id.  ``groups_sha256`` is the digest of the groups written as ``a1,a2|b1;a3|b2,b3``, and
    empty for a text without tokens.  For the files and for texts without tokens see ``align_texts``.
    """
    files = tokenizer_files(docs.sparkSession, tokenizer_a, tokenizer_b)
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    key = StructField("id", docs.schema[id_column].dataType)
    pair = StructType([StructField("a", IntegerType()), StructField("b", IntegerType()), StructField("links", LongType())])
    counted = [key, *[StructField(c, LongType()) for c in numbers], StructField("groups_sha256", StringType())]
    schema = StructType([StructField("chunk", LongType()), *counted, StructField("links", BinaryType()), StructField("pairs", ArrayType(pair))])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, (ids, texts) in enumerate(chunks(batches)):
            words = load_words(*files.value)
            found = align_chunk(texts, words)
            span = len(words.bytes[1])
            different, at, links = np.unique(found.a[found.link_a] * span + found.b[found.link_b], return_inverse=True, return_counts=True)
            order = np.argsort(-links, kind="stable")  # frequent pairs get small numbers, which take less room
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            different, links, at = different[order], links[order], rank[at]
            pairs = pa.StructArray.from_arrays([pa.array(different // span, pa.int32()), pa.array(different % span, pa.int32()), pa.array(links, pa.int64())], ["a", "b", "links"])
            # the list of pairs goes with the chunk's first text
            lists = pa.ListArray.from_arrays(pa.array([0] + [len(different)] * len(ids), pa.int32()), pairs)
            bounds = found.link_starts
            starts = [found.a_starts, found.b_starts, found.group_starts, bounds]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([task + number] * len(ids), pa.int64()), ids, *[pa.array(np.diff(s), pa.int64()) for s in starts],
                    pa.array([hashlib.sha256(groups).hexdigest() if groups else "" for groups in written_groups(found, words)], pa.string()),
                    pa.array([packed(at[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary()), lists,
                ],
                schema.names,
            )

    def weighed(texts: pa.Table, sums: pa.Table) -> pa.Table:
        sums = sums.sort_by("place")
        counts, best = sums["count"].to_numpy(), sums["best"].to_numpy()
        at = [unpacked(x.as_py(), n.as_py()) for x, n in zip(texts["links"], texts["n_links"])]
        totals = [pa.array([int(values[x].sum()) for x in at], pa.int64()) for values in (best, counts)]
        return pa.table([*texts.select([f.name for f in counted]).columns, *totals], [f.name for f in counted] + ["n_best", "count_sum"])

    rows = stored(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(listed, schema), "aligned-texts")
    pairs = rows.where("size(pairs) > 0").select("chunk", F.posexplode("pairs").alias("place", "pair")).select("chunk", "place", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("links").alias("count"))
    # a B id has at most as many partners as vocabulary A has ids
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))
    sums = pairs.join(counts, ["a", "b"]).select(F.col("chunk").alias("listed_by"), "place", "count", "best")
    result = StructType([*counted, StructField("n_best", LongType()), StructField("count_sum", LongType())])
    found = rows.drop("pairs").groupBy("chunk").cogroup(sums.groupBy("listed_by")).applyInArrow(weighed, result)
    return found.select(F.col("id").alias(id_column), *numbers, "n_best", "count_sum", "groups_sha256")
