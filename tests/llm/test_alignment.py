"""Token alignments against a plain merge of both tokenizers' tokens, text by text."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from sessionflow.llm import alignment, jobs
from sessionflow.llm.alignment import align_texts, merge_in_lockstep

from .rows import DE, EN, ROWS, documents

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in jobs.ALIGNED]
#: made-up texts: strings of special tokens, control characters, spaces that one side may change, a long text
MORE = [(100, "<s> [INST] <|endoftext|> </s>", "en", "a"), (101, "  two  spaces\tand\n\nlines ", "en", "a"), (102, "\0\x01 ﬁ ½ é é ▁x", "en", "a"), (103, f"{EN}. 1,234 don't {DE}! " * 90, "en", "a")]


def tokens(text: str):
    """[(id, bytes)] of both sides by the libraries alone, without alignment code; none if the bytes are not those of the text."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders, pre_tokenizers

    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = {pre_tokenizers.ByteLevel(False, use_regex=False).pre_tokenize_str(chr(c))[0][0]: c for c in range(128)}
    assert decoders.ByteLevel().decode(["Ġa"]) == " a" and letters["Ġ"] == 32
    data = " " + text
    found = first.encode(data, add_special_tokens=False)
    # a token's bytes: those of the text up to where the next one begins, by re-encoding the byte-level letters
    table = alignment.byte_letters()
    assert all(table[letter] == c for letter, c in letters.items())
    a = [(k, bytes(table[c] for c in first.id_to_token(k))) for k in found.ids]
    b = []
    for k in second.encode(text):
        piece = second.id_to_piece(k)
        b.append((k, bytes([int(piece[3:5], 16)]) if second.is_byte(k) else piece.replace("▁", " ").encode()))
    if not text or any(b"".join(x for _, x in side) != data.encode() for side in (a, b)):
        return [], []
    return a, b


def plain(text: str | None):
    """(groups, links) of one text."""
    a, b = tokens(text or "")
    groups, links = [], []
    i = j = end_a = end_b = 0
    while i < len(a) or j < len(b):
        group = ([], [])
        while not group[0] or end_a != end_b:
            if end_a <= end_b:
                group[0].append(a[i][0])
                end_a, i = end_a + len(a[i][1]), i + 1
            else:
                group[1].append(b[j][0])
                end_b, j = end_b + len(b[j][1]), j + 1
        groups.append(group)
    spans = [[], []]
    for side, found in enumerate((a, b)):
        at = 0
        for k, data in found:
            spans[side].append((k, at, at + len(data)))
            at += len(data)
    first = 0
    for k, start, end in spans[0]:
        while first < len(spans[1]) and spans[1][first][2] <= start:
            first += 1
        for other, begin, stop in spans[1][first:]:
            if begin >= end:
                break
            links.append((k, other))
    return groups, links


def written(groups) -> str:
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


@pytest.mark.parametrize("chunk,known,lane", [(2 << 20, 1 << 21, 512), (300, 50, 8)])
def test_statistics_equal_a_plain_merge(spark, tmp_path, monkeypatch, chunk, known, lane):
    for name, value in (("CHUNK_BYTES", chunk), ("KNOWN_TOKENS", known), ("LANE", lane)):
        monkeypatch.setattr(alignment, name, value)
    rows = [r for r in ROWS if len(r[1] or "") < 10_000] + MORE
    documents(spark, rows).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    merged = {text: plain(text) for _, text, *_ in rows}
    counts = Counter(link for _, text, *_ in rows for link in merged[text][1])
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = []
    for key, text, *_ in rows:
        groups, links = merged[text]
        digest = hashlib.sha256(written(groups).encode()).hexdigest() if groups else ""
        sides = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        want.append((key, *sides, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest))
    got = jobs.document_alignments(spark, str(tmp_path)).collect()
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got)
    assert sum(r[3] > 0 for r in want) > 5 and any(r[3] == 0 for r in want)


def test_groups_of_each_text(spark):
    for r in align_texts(documents(spark, MORE), *FILES).collect():
        groups, start = [], (0, 0)
        for end in zip(r.a_ends, r.b_ends):
            groups.append((r.a_ids[start[0] : end[0]], r.b_ids[start[1] : end[1]]))
            start = end
        assert written(groups) == written(plain({k: t for k, t, *_ in MORE}[r.doc_id])[0])
    none = documents(spark).limit(0)
    assert align_texts(none, *FILES).count() == alignment.link_statistics(none, *FILES).count() == 0


def test_lockstep_reads_long_texts_in_several_places(monkeypatch):
    rng = np.random.default_rng(1)
    ends = np.arange(1, 20_001)
    a, b = (ends[np.sort(np.append(rng.choice(19_999, 9000, replace=False), 19_999))] for _ in range(2))
    monkeypatch.setattr(alignment, "LANE", 1 << 20)
    whole = merge_in_lockstep(a, b, np.array([0]), np.array([0]))
    monkeypatch.setattr(alignment, "LANE", 64)
    parts = merge_in_lockstep(a, b, np.array([0]), np.array([0]))
    assert sorted(zip(*whole[:2])) == sorted(zip(*parts[:2])) and sorted(zip(*whole[2:])) == sorted(zip(*parts[2:]))
