"""Passages of test items in documents, against plain Python over the same rows."""

import hashlib
import random
import re

import pytest

from sessionflow.llm import decontamination, jobs
from sessionflow.llm.decontamination import find_test_passages

from .rows import EN, ROWS, documents


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for key, test in items:
        test = words_of(test)
        size = min(window, len(test))
        windows = {tuple(test[k : k + size]) for k in range(len(test) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(key)
    return len(words), len(hit), found


def made_up(seed: int) -> tuple[list, list]:
    """Documents and test items over few words, so that they share many passages; items of 0 to 30 words."""
    rng = random.Random(seed)
    line = lambda n: "".join(rng.choice(["a", "B", "c", "dé", "7", "ß中"]) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    items = [(k % 25 if k % 9 else None, line(rng.choice([0, 1, 4, 6, 9, 10, 11, 30]))) for k in range(30)]
    docs = [(k, line(rng.randrange(60)) + rng.choice(items)[1] * rng.randrange(3) + line(3), "en", "a") for k in range(60)]
    return docs + ROWS, items + [(99, EN), (98, EN), (97, None)]


@pytest.mark.parametrize("window,block_words,part_bytes", [(10, 1 << 17, 1 << 22), (7, 60, 40)])
def test_passages_equal_plain_search(spark, monkeypatch, window, block_words, part_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    docs, items = made_up(window)
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = find_test_passages(documents(spark, docs), tests, window).collect()
    want = [(key, *plain(text, items, window)) for key, text, *_ in docs]
    order = lambda rows: sorted(repr((a, b, c, sorted(map(str, d)))) for a, b, c, d in rows)
    assert order((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == order(want)
    assert any(r.n_hit for r in got) and not all(r.n_hit for r in got)
    for r in got:
        assert len({k for s in r.spans for k in range(s.start, s.end)}) == r.n_hit


def test_the_search_skips_words():
    table = decontamination.window_tables([(1, "one two three four five six seven eight nine ten")], 10)[0]
    looked_at = []
    table.shifts = type("Counted", (dict,), {"get": lambda self, block, far: looked_at.append(block) or dict.get(self, block, far)})(table.shifts)
    words = b"the cat sat on the mat".split() * 100 + b"one two three four five six seven eight nine ten".split()
    assert [start for start, _ in table.occurrences(words)] == [600]
    assert len(looked_at) < len(words) / 7


def test_long_items_and_empty_tables(spark):
    tests = spark.createDataFrame([(1, " ".join(map(str, range(9000)))), (2, None)], "item_id long, text string")
    docs = documents(spark, [(k, " ".join(map(str, range(k, k + 12))), "en", "a") for k in (0, 4090, 4095, 8988, 8995)])
    assert {r.doc_id: r.n_hit for r in find_test_passages(docs, tests).collect()} == {0: 12, 4090: 12, 4095: 12, 8988: 12, 8995: 0}
    assert find_test_passages(docs.limit(0), tests).count() == 0
    assert {r.n_hit for r in find_test_passages(docs, tests.limit(0)).collect()} == {0}


def test_job_lists_items(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(10, EN), (9, EN), (3, "unheard of")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {(r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in jobs.document_test_passages(spark, str(tmp_path)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (7, 21, 21, 2, sha("10,9"), True) in got and (5, 0, 0, 0, sha(""), False) in got
