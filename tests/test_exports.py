from pyspark.sql import functions as F

from sessionflow.operators import interactions as I
from sessionflow.plans import exports as X
from sessionflow.plans import lists as L
from sessionflow.sources.tables import read_table
from tests.helpers import duck, rows_of_spark


def test_text_exports_give_what_the_tables_hold(spark, odd, tmp_path):
    names = ("view_log", "article_clicks", "shop_clicks", "session_logs")
    views, articles, shop, lines = (read_table(spark, odd, name) for name in names)
    paths = [str(tmp_path / name) for name in names]
    views.write.option("header", "true").option("sep", ";").csv(paths[0])
    articles.repartition(3).write.option("header", "true").csv(paths[1])
    shop.write.csv(paths[2])
    lines.write.json(paths[3])
    got = X.unify_exports(spark, paths[0], paths[1] + "/*.csv", *paths[2:], out_dir=str(tmp_path / "out"))
    parts = {"view_log": I.from_view_log(views), "article_clicks": I.from_article_clicks(articles), "shop_clicks": I.from_shop_clicks(shop), "session_logs": X.viewed_items(lines)}
    for source, rows in parts.items():
        want = rows.where("Timestamp is not null").groupBy("SessionID", "ItemID").agg(F.min("Timestamp").alias("Timestamp"), F.count("*").alias("rows_seen"))
        assert rows_of_spark(got.where(F.col("source") == source), want.columns) == rows_of_spark(want, want.columns)
    report = {r["source"]: r for r in spark.read.parquet(str(tmp_path / "out/unified_report")).collect()}
    assert report["article_clicks"]["rows_read"] == articles.count() and report["session_logs"]["rows_left_out"] > 0


def test_submission_lines_are_matched_by_position(spark, odd, tmp_path):
    exported = L.export_submission_lists(spark, odd, out_dir=str(tmp_path))
    lists = {r["session_line"]: r["items"] for r in exported.collect()}
    bought = dict(duck(odd).execute("SELECT line_no, item_bought FROM session_logs").fetchall())
    want = {(n, line): items for n, (line, items) in enumerate(sorted(lists.items()), 1) if bought.get(line) is not None}
    whole = "\n".join(p.read_text().rstrip("\n") for p in sorted((tmp_path / "submission").glob("part-*")) if p.read_text())
    (tmp_path / "whole.csv").write_text(whole + "\n")
    for path in ("submission", "whole.csv"):
        rows = X.score_submission(spark, odd, str(tmp_path / path), exported).collect()
        assert {(r["file_line"], r["session_line"]): r["items"] for r in rows} == want
        for r in rows:
            place = r["items"].index(bought[r["session_line"]]) + 1 if bought[r["session_line"]] in r["items"] else None
            assert r["hit_pos"] == place and (place is None or len(set(r["items"])) < 10 or abs(r["mrr_at_10"] - 1 / place) < 1e-12)


def test_histories_with_and_without_purchases(spark, tmp_path):
    # lines made up for the test: a null purchase, an empty history and text that needs escaping
    event = '{"event_info": "a \\"b\\"\\t<!-- é", "event_timestamp": "2026-01-05T10:00:00.000-0400", "event_type": "search"}'
    (tmp_path / "known.json").write_text(f'{{"line_no": 1, "user_history": [{event}], "item_bought": 5}}\n{{"item_bought": null, "line_no": 2, "user_history": []}}\n')
    (tmp_path / "open.json").write_text(f'{{"line_no": 3, "user_history": [{event}, {{"event_type": null}}]}}\n')
    files = [str(tmp_path / name) for name in ("known.json", "open.json")]
    got = {r["line_no"]: r for r in X.load_histories(spark, files).collect()}
    assert {k: (r["kind"], r["item_bought"], len(r["user_history"])) for k, r in got.items()} == {1: ("known", 5, 1), 2: ("known", None, 0), 3: ("open", 0, 2)}
    assert got[1]["user_history"][0]["event_info"] == 'a "b"\t<!-- é' and got[3]["user_history"][1]["event_type"] is None
    assert sorted(map(str, X.load_histories(spark, files[::-1]).collect())) == sorted(map(str, got.values()))
    alone = X.load_histories(spark, files[1], str(tmp_path / "out"))
    assert alone.columns == ["line_no", "kind", "item_bought", "user_history"] and [r["item_bought"] for r in alone.collect()] == [0]
