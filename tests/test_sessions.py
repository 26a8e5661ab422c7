import duckdb
from pyspark.sql import functions as F

from sessionflow.operators import sessions as S
from sessionflow.plans import clicks as C
from sessionflow.plans import views as V
from tests.helpers import assert_same, duck


def _check_candidates(df, vocab_items):
    rows = df.select("ItemID", "AvailableItems").collect()
    for r in rows:
        a = list(r["AvailableItems"])
        assert a[-1] == r["ItemID"]
        drawn = a[:-1]
        assert len(drawn) == len(set(drawn)) == min(99, len(vocab_items) - (1 if r["ItemID"] in vocab_items else 0))
        assert r["ItemID"] not in drawn
        assert set(drawn) <= vocab_items
    return rows


def test_view_session_table(spark, sf001):
    df = V.prepare_view_sessions(spark, sf001)
    assert_same(df.select("SessionID", "ItemID", "Timestamp", "ItemIDHistory", "visit"), sf001, V.VIEW_SESSIONS_WITHOUT_CANDIDATES_SQL)
    con = duck(sf001)
    vocab = {r[0] for r in con.execute(V.VIEW_SESSIONS_WITHOUT_CANDIDATES_SQL.replace(
        "SELECT SessionID, ItemID, Timestamp,\n       list_resize(list_reverse(earlier[1:10]), 10, 0) AS ItemIDHistory, 1 AS visit\nFROM o WHERE step >= 2",
        "SELECT DISTINCT ItemID FROM kept")).fetchall()}
    _check_candidates(df, vocab)


def test_candidates_repeat_under_seed(spark, sf001):
    a = {(r[0], r[1]): list(r[2]) for r in V.prepare_view_sessions(spark, sf001).select("SessionID", "ItemID", "AvailableItems").collect()}
    b = {(r[0], r[1]): list(r[2]) for r in V.prepare_view_sessions(spark, sf001).select("SessionID", "ItemID", "AvailableItems").collect()}
    assert a == b


def test_candidates_do_not_depend_on_the_block_size(spark):
    # made-up rows for the test: 3 sessions over 150 items
    rows = spark.createDataFrame([(s, i) for s in range(3) for i in range(s, 150, 3)], "SessionID bigint, ItemID bigint")
    vocab = rows.select("ItemID")
    small = S.candidate_lists(rows, vocab, 100, 7, block=4096)
    big = S.candidate_lists(rows, vocab, 100, 7, block=128)
    got_small = {(r[0], r[1]): list(r[2]) for r in small.select("SessionID", "ItemID", "AvailableItems").collect()}
    got_big = {(r[0], r[1]): list(r[2]) for r in big.select("SessionID", "ItemID", "AvailableItems").collect()}
    assert got_small == got_big
    _check_candidates(small, set(range(150)))


def test_tiny_vocabulary(spark):
    # made-up rows for the test: fewer items than the list size
    rows = spark.createDataFrame([(1, 10), (1, 20), (2, 10), (2, 30)], "SessionID bigint, ItemID bigint")
    out = {(r[0], r[1]): list(r[2]) for r in S.candidate_lists(rows, rows.select("ItemID"), 100, 1).collect()}
    for (s, i), a in out.items():
        assert a[-1] == i and sorted(a[:-1]) == sorted({10, 20, 30} - {i})


def test_history_modes(spark):
    # made-up session of five items in time order
    df = spark.createDataFrame([(1, i, i) for i in [1, 2, 3, 4, 5]], "SessionID bigint, ItemID bigint, t int").withColumn(
        "Timestamp", F.timestamp_seconds("t")
    )
    out = {r["ItemID"]: list(r["ItemIDHistory"]) for r in S.with_oldest_history(df.drop("t"), 3, 0).collect()}
    assert out[5] == [3, 2, 1] and out[2] == [1, 0, 0] and out[1] == [0, 0, 0]


def test_article_and_shop_tables_have_whole_seconds_and_positional_read(spark, sf001):
    art = C.prepare_article_sessions(spark, sf001)
    assert art.filter(F.unix_micros("Timestamp") % 1000000 != 0).count() == 0
    shop = C.prepare_shop_sessions(spark, sf001)
    assert shop.columns == ["SessionID", "ItemID", "Timestamp", "ItemIDHistory", "AvailableItems", "visit"]
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{sf001}/shop_clicks.parquet')").fetchone()[0]
    assert n > 0
