"""Secrets in texts, found through an inverted index of trigrams.

A rule is a regular expression.  Its parse tree gives a Boolean query over the trigrams that every match must
hold, in lower case: all trigrams of a literal run, all parts of a sequence, one of the branches of a choice.
The postings of a block of texts list, for every trigram that some rule asks for, the texts that hold it.
Intersecting and uniting them leaves each rule a few candidates, which the expression itself then checks.  A
rule without such trigrams checks every text.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.buffers import text_bytes, windows

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    #: a match counts only if this group has at least so many characters
    group: int = 0
    least: int = 0
    any_case: bool = False

    @property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # the same matches as runs of any length of which only those of 24 and more count, but with one step per letter
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    # only from the start of a run of its letters, as a run may hold very many beginnings
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"[a-z][a-z0-9+]{2,9}://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)

#: A query is a trigram, ("all", queries), ("any", queries), or None if anything may match.
Query = str | tuple | None


def trigram_query(pattern: str) -> Query:
    """What the trigrams of a text in lower case must satisfy if ``pattern`` is to match in it."""
    return _of_sequence(parser.parse(pattern))


def _combine(how: str, parts: list[Query]) -> Query:
    parts = list(dict.fromkeys(parts))
    if how == "any" and None in parts:
        return None
    parts = [p for p in parts if p is not None]
    return (how, tuple(parts)) if len(parts) > 1 else parts[0] if parts else None


def _of_sequence(items) -> Query:
    parts, run = [], ""
    for kind, value in [*items, (None, None)]:
        if kind is kinds.LITERAL and value < 128:
            run += chr(value).lower()
            continue
        parts += [run[k : k + 3] for k in range(len(run) - 2)]
        run = ""
        if kind is kinds.SUBPATTERN:
            parts.append(_of_sequence(value[-1]))
        elif kind is kinds.BRANCH:
            parts.append(_combine("any", [_of_sequence(branch) for branch in value[1]]))
        elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[0] > 0:
            parts.append(_of_sequence(value[2]))
    return _combine("all", parts)


def trigrams(query: Query) -> set[str]:
    return set() if query is None else {query} if isinstance(query, str) else set().union(*map(trigrams, query[1]))


def postings(data: np.ndarray, offsets: np.ndarray, wanted: list[str]) -> dict[str, np.ndarray]:
    """The texts that hold each wanted trigram, in order."""
    letters = sorted(set("".join(wanted)))
    code = np.zeros(256, np.uint32)
    for k, letter in enumerate(letters, 1):
        code[[ord(letter), ord(letter.upper())]] = k
    size = len(letters) + 1
    number = np.zeros(size**3, np.uint16)
    for k, gram in enumerate(wanted, 1):
        a, b, c = (int(code[ord(x)]) for x in gram)
        number[(a * size + b) * size + c] = k
    texts, grams = [], []
    for first, end, _, _ in windows(offsets):
        part = code[data[first : end + 2]]
        found = number[(part[:-2] * size + part[1:-1]) * size + part[2:]]
        at = np.flatnonzero(found)
        text = np.searchsorted(offsets, at + first, "right") - 1
        inside = at + first + 3 <= offsets[text + 1]
        pairs = np.unique(text[inside] * len(number) + found[at[inside]])
        texts.append(pairs // len(number))
        grams.append(pairs % len(number))
    texts, grams = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (texts, grams))
    return {gram: np.unique(texts[grams == k]) for k, gram in enumerate(wanted, 1)}


def candidates(query: Query, index: dict[str, np.ndarray], texts: int) -> np.ndarray:
    if query is None:
        return np.arange(texts)
    if isinstance(query, str):
        return index[query]
    return reduce(np.intersect1d if query[0] == "all" else np.union1d, (candidates(q, index, texts) for q in query[1]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id and ``spans``, an array of (kind, start, end) in code points, end exclusive.

    Matches of one rule don't overlap and are taken from the left; spans are in order of start, then of the rules.
    A null text has none.  Other columns are not read.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = sorted(set().union(*map(trigrams, queries)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            index = postings(*text_bytes(texts), wanted)
            spans = [[] for _ in range(len(texts))]
            for order, (rule, query) in enumerate(zip(rules, queries)):
                found = rule.compiled.finditer
                for row in candidates(query, index, len(texts)).tolist():
                    spans[row] += [(m.start(), order, m.end()) for m in found(texts[row].as_py() or "") if len(m[rule.group]) >= rule.least]
            named = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(of)] for of in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(named, pa.list_(SPAN))], [id_column, "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column)).mapInArrow(scan, f"`{id_column}` {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
