import unicodedata
from collections import Counter

from pyspark.sql import functions as F
from sessionflow.functions.times import parse_iso_zoned
from sessionflow.plans import marketplace as M
from tests.helpers import duck


def ref_tokens(text):
    s = "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch)).lower()
    while "<!--" in s and "-->" in s[s.index("<!--") + 4 :]:
        start = s.index("<!--")
        s = s[:start] + s[s.index("-->", start + 4) + 3 :]
    s = "".join(ch if ch.isalpha() else " " for ch in s)
    toks = [t for t in s.split() if len(t) > 1]
    return toks or ["PAD"]


def _texts(base):
    con = duck(base)
    searches = con.execute(
        "SELECT line_no, p, e.event_info FROM (SELECT line_no, unnest(user_history) e, generate_subscripts(user_history, 1) p FROM session_logs) "
        "WHERE e.event_type = 'search' AND e.event_info IS NOT NULL"
    ).fetchall()
    titles = con.execute("SELECT item_id, title FROM item_meta").fetchall()
    return {("search", s, p): t for s, p, t in searches} | {("title", i, 0): t for i, t in titles}


def test_tokens_match_reference(spark, sf001):
    want = {k: ref_tokens(t) for k, t in _texts(sf001).items()}
    got = {(r["source"], r["session_id"], r["pos"]): list(r["tokens"]) for r in M.tokenize_search_texts(spark, sf001).collect()}
    assert got == want


def test_vocabulary_ids(spark, sf001):
    toks = {k: ref_tokens(t) for k, t in _texts(sf001).items()}
    counts = Counter(t for ts in toks.values() for t in ts)
    kept = sorted((t for t, c in counts.items() if c >= 2), key=lambda t: (-counts[t], t))
    ids = {t: i + 2 for i, t in enumerate(kept)}
    got = {(r["source"], r["session_id"], r["pos"]): list(r["ids"]) for r in M.build_token_vocabulary(spark, sf001).collect()}
    assert got == {k: [ids.get(t, 1) for t in ts] for k, ts in toks.items()}


def test_iso_times_with_any_fraction(spark):
    texts = ["2026-01-25T11:30:42Z", "2026-01-25T11:30:42.5-0400", "2026-01-25T11:30:42.123456+00:00", "2026-01-25T11:30:42", "2026-13-01T00:00:00Z"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(F.date_format(parse_iso_zoned("t"), "HH:mm:ss.SSSSSS")).collect()]
    assert got == ["11:30:42.000000", "15:30:42.500000", "11:30:42.123456", None, None]


def test_event_texts_in_plain_python(spark, odd):
    titles = {r["item_id"]: r["title"] for r in M._items(spark, odd).collect()}
    last = {(r["session_id"], r["event_pos"]): list(r["tokens"]) for r in M.last_text_feature(spark, odd).collect()}
    windows = {(r["session_id"], r["event_pos"]): [list(t) for t in r["window"]] for r in M.recent_search_token_window(spark, odd).collect()}
    sessions = {}
    for r in M._timed(spark, odd).collect():
        sessions.setdefault(r["session_id"], []).append(r)
    seen = 0
    for events in sessions.values():
        before = []
        for r in sorted(events, key=lambda r: (r["event_timestamp"], r["event_pos"])):
            key, search = (r["session_id"], r["event_pos"]), r["event_type"] == "search" and r["event_info"] is not None
            text = r["event_info"] if search else titles.get(r["item"]) if r["is_view"] else None
            assert last[key] == ((ref_tokens(text) if text is not None else []) + ["PAD"] * 10)[:10]
            assert windows[key] == before[-5:]
            before.append(ref_tokens(r["event_info"]) if search else ["PAD"])
            seen += 1
    assert seen == len(last) == len(windows)
