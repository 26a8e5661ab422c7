"""Byte-level BPE by dynamic programming over prefixes.

The encoding of every prefix of a piece of text ends in one token, and that token alone fixes the rest: what
stands before it is the encoding of a shorter prefix.  So the last token of each prefix is all that is stored.
It is the one token that ends there and stays apart from the last token before it, which a look at the merges
along the border between the two tells.  Appending bytes goes on from the stored tokens, and after an edit
only what follows the change is computed again.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Unicode white space
BLANKS = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: pieces, and pairs of tokens, that each worker remembers before it starts again
REMEMBERED = 300_000


def category(initial: str, end: int) -> str:
    """The characters below ``end`` whose Unicode category begins with ``initial``, as ranges of a character class."""
    runs = groupby(range(end), lambda c: unicodedata.category(chr(c))[0] == initial)
    ranges = [(run[0], run[-1]) for inside, run in ((inside, list(run)) for inside, run in runs) if inside]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges)


def split_pattern(end: int = sys.maxunicode + 1) -> re.Pattern:
    """Contractions, then words, numbers and other signs with up to one space before each, then white space.

    For texts of characters below ``end``; few characters make a fast pattern.
    """
    letter, number = category("L", end), category("N", end)
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{BLANKS}{letter}{number}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"
    )


class Splitter:
    def __init__(self):
        self.latin, self.any = split_pattern(256).findall, split_pattern().findall

    def __call__(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.any(text)
        return self.latin(text)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Encoder:
    """Ranks, with the last merge of every token and the merge of every two neighbours that have one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.size = max(ranks.values()) + 1
        self.words = [k.to_bytes(4, "little") for k in range(self.size)]
        #: the two parts of each token's last merge; -1 for single bytes
        self.left, self.right = [-1] * self.size, [-1] * self.size
        self.merges: dict[int, int] = {}
        #: ends of tokens that merging can give, with the token or -1 if it takes more bytes; tokens that it can't give only stand for a whole piece
        self.endings: dict[bytes, int] = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                a, b = ranks.get(token[:k]), ranks.get(token[k:])
                if a is not None and b is not None:
                    self.merges[a * self.size + b] = rank
            parts = self._last_merge(token)
            if len(parts) < 3:
                for k in range(1, len(token)):
                    self.endings.setdefault(token[k:], -1)
                self.endings[token] = rank
                if len(parts) == 2:
                    self.left[rank], self.right[rank] = parts
        self.apart: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    @classmethod
    def restored(cls, tables: dict) -> Encoder:
        """The encoder with these attributes; what it remembers stays with them."""
        encoder = cls.__new__(cls)
        encoder.__dict__ = tables
        return encoder

    def _last_merge(self, token: bytes) -> list[int]:
        """What is left of a token's bytes before the merge that makes the token."""
        parts = [token[k : k + 1] for k in range(len(token))]
        while len(parts) > 2:
            pairs = [(self.ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not pairs:
                break
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return [self.ranks[p] for p in parts]

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether the bytes of two neighbours, encoded together, give just these two tokens.

        Undoes the later merge of the two again and again.  What then meets at the border must not have a merge
        of its own that comes before the one undone; of equal ranks the left one comes first.
        """
        merges, left, right, size = self.merges, self.left, self.right, self.size
        left_until = right_until = size
        while True:
            across = merges.get(a * size + b, size)
            if across < left_until and across <= right_until:
                return False
            if right[a] < 0 and left[b] < 0:
                return True
            if left[b] < 0 or right[a] >= 0 and a > b:
                left_until, a = a, right[a]
            else:
                right_until, b = b, left[b]

    def prefixes(self, piece: bytes, last: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``piece``; ``last`` holds those known already, from a text that begins alike."""
        last, endings, apart, size = list(last or ()), self.endings, self.apart, self.size
        if len(apart) > REMEMBERED:
            apart.clear()
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = endings[piece[start:end]]
                if token < 0:
                    continue
                if not start:
                    break
                pair = last[start - 1] * size + token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.stay_apart(last[start - 1], token)
                if fits:
                    break
            last.append(token)
        return last

    def edited(self, piece: bytes, last: list[int], start: int, end: int, by: bytes) -> tuple[bytes, list[int]]:
        """Replace ``piece[start:end]``; the prefixes before ``start`` are taken over."""
        piece = piece[:start] + by + piece[end:]
        return piece, self.prefixes(piece, last[:start])

    def walk_back(self, last: list[int]) -> list[int]:
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.walk_back(self.prefixes(piece))

    def pack(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its pieces, as little-endian 32-bit numbers.

        New pieces are taken in order, so that each goes on from the prefix it shares with the one before.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        before, last = b"", []
        for piece in sorted(set().union(*texts).difference(self.known)):
            raw = piece.encode("utf-8")
            token = self.ranks.get(raw)
            if token is None:
                shared = 0
                for x, y in zip(before, raw):
                    if x != y:
                        break
                    shared += 1
                before, last = raw, self.prefixes(raw, last[:shared])
                self.known[piece] = b"".join([self.words[t] for t in self.walk_back(last)])
            else:
                self.known[piece] = self.words[token]
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in texts]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``tokens`` (ids as little-endian unsigned 32-bit numbers) and ``decoded`` (their bytes).

    Each piece of the split pattern is encoded by itself and no text stands for a special token.  A null text is
    empty.  Other columns are not read.
    """
    tables = docs.sparkSession.sparkContext.broadcast(vars(Encoder(ranks)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = Encoder.restored(tables.value), Splitter()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                packed = encoder.pack([pieces(text or "") for text in part.column(1).to_pylist()])
                decoded = map(encoder.decode, packed)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary()), pa.array(decoded, pa.binary())], [id_column, "tokens", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column)).mapInArrow(encode, f"`{id_column}` {kind}, tokens binary, decoded binary")
