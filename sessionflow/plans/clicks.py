"""Jobs over the news click log and the second shop's click export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.operators import factors as FA
from sessionflow.operators import interactions as I
from sessionflow.operators import sessions as S
from sessionflow.operators.ordering import global_row_number
from sessionflow.session import checkpoint_dir, output_dir
from sessionflow.sources.sinks import write_table
from sessionflow.sources.tables import read_shop_export, read_table


def _out(spark: SparkSession, out_dir: str | None) -> str | None:
    return out_dir or output_dir(spark)


def _session_table(spark: SparkSession, interactions: DataFrame, out_dir: str | None, name: str, until: str | None, days: int,
                   min_item: int, n: int, list_size: int, seed: int) -> DataFrame:
    table = S.supervised_sessions(I.until(interactions, until), days, min_item, n, list_size, seed)
    out = _out(spark, out_dir)
    if out:
        write_table(table, f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")
    return table


def prepare_article_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None, until: str | None = None, days: int = 16,
                             min_item: int = 5, n: int = 10, list_size: int = 100, seed: int = 42) -> DataFrame:
    """Supervised session table of the news clicks (click time cut to whole seconds)."""
    clicks = I.from_article_clicks(read_table(spark, base_dir, "article_clicks"))
    return _session_table(spark, clicks, out_dir, "article_sessions", until, days, min_item, n, list_size, seed)


def prepare_shop_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None, until: str | None = None, days: int = 16,
                          min_item: int = 5, n: int = 10, list_size: int = 100, seed: int = 42) -> DataFrame:
    """Supervised session table of the header-less shop click export (columns taken by position)."""
    clicks = I.from_shop_clicks(read_shop_export(spark, base_dir))
    return _session_table(spark, clicks, out_dir, "shop_sessions", until, days, min_item, n, list_size, seed)


def article_session_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions whose recorded size, start or user disagree with the clicks present."""
    clicks = read_table(spark, base_dir, "article_clicks")
    distinct_rows = clicks.groupBy(*clicks.columns).agg(F.count(F.lit(1)).alias("_n"))
    per = distinct_rows.groupBy("session_id").agg(
        F.sum("_n").cast("long").alias("clicks"),
        F.count(F.lit(1)).cast("long").alias("distinct_clicks"),
        F.max("session_size").cast("int").alias("recorded"),
        F.min("click_timestamp").alias("first_click"),
        F.min("session_start").alias("start"),
        F.count_distinct("user_id").cast("long").alias("users"),
    )
    return per.filter((F.col("recorded") != F.col("distinct_clicks")) | (F.col("first_click") < F.col("start")) | (F.col("users") > 1))


def _confidence(clicks: DataFrame) -> DataFrame:
    """Clicks per (user, article) with exact repeated rows counted once."""
    return clicks.distinct().groupBy("user_id", F.col("click_article_id").alias("article_id")).agg(
        F.count(F.lit(1)).alias("clicks"), F.max(F.struct("click_timestamp")).alias("_last")
    )


def hold_out_latest(confidence: DataFrame) -> DataFrame:
    """``confidence`` with ``held_out`` set on the latest clicked article (ties: larger id) of readers of 3 or more."""
    latest = Window.partitionBy("user_id").orderBy(F.col("_last.click_timestamp").desc(), F.col("article_id").desc())
    articles = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    return confidence.withColumn("held_out", (F.row_number().over(latest) == 1) & (articles >= 3))


def implicit_factor_recommendations(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """``k`` articles new to each reader, best first by factors learned from click counts."""
    return recommend_articles(read_table(spark, base_dir, "article_clicks"), k)


def recommend_articles(clicks: DataFrame, k: int = 20) -> DataFrame:
    """One list per reader, learned without each reader's latest article, which is left for judging the lists."""
    checkpoint_dir(clicks.sparkSession)
    fit = hold_out_latest(_confidence(clicks)).where(~F.col("held_out")).select("user_id", "article_id", "clicks")
    users = global_row_number(fit.select("user_id").distinct(), ["user_id"], "u", start=0).withColumn("u", F.col("u").cast("int"))
    articles = global_row_number(fit.select("article_id").distinct(), ["article_id"], "a", start=0).withColumn("a", F.col("a").cast("int"))
    data = fit.join(users, "user_id").join(articles, "article_id").select("u", "a", F.col("clicks").cast("float").alias("clicks")).checkpoint()
    best = FA.best_unseen(FA.factorise(data), data, k).join(articles, "a")
    lists = best.groupBy("u").agg(F.array_sort(F.collect_list(F.struct("place", "article_id"))).alias("best"))
    return users.join(lists, "u", "left").select("user_id", F.coalesce("best.article_id", F.array().cast("array<bigint>")).alias("items"))


def sample_negative_interactions(spark: SparkSession, base_dir: str, p: float = 1.0, seed: int = 11) -> DataFrame:
    """Clicked articles of each reader with label 1 and ``floor(p)`` drawn ones with label 0 for each of them."""
    clicks = read_table(spark, base_dir, "article_clicks")
    return with_negatives(clicks.select("user_id", F.col("click_article_id").alias("article_id")).distinct(), max(int(p), 0), seed)


def with_negatives(positives: DataFrame, each: int, seed: int = 11) -> DataFrame:
    """Add ``each`` articles per row, drawn uniformly from those the reader never clicked.

    Articles are numbered 0, 1, ...; a draw is a number r below the count of unclicked articles and stands for the r-th of
    these.  It is found by adding the clicked articles before it, one running count over the reader's clicks and draws,
    so no draw is ever rejected.  Readers who clicked everything get no negatives.
    """
    labelled = positives.select("user_id", "article_id", F.lit(1).alias("label"))
    if each == 0:
        return labelled
    articles = global_row_number(positives.select("article_id").distinct(), ["article_id"], "a", start=0)
    reader = Window.partitionBy("user_id")
    clicked = positives.join(articles, "article_id").select(
        "user_id", "a", (F.col("a") - F.row_number().over(reader.orderBy("a")) + 1).alias("unclicked_before"),
        (articles.select(F.count(F.lit(1))).scalar() - F.count(F.lit(1)).over(reader)).alias("unclicked"),
    )
    draws = clicked.where("unclicked > 0").select("user_id", "a", "unclicked", F.explode(F.sequence(F.lit(1), F.lit(each))).alias("draw")).select(
        "user_id", F.pmod(F.xxhash64("user_id", "a", "draw", F.lit(seed)), "unclicked").alias("r"), F.lit(1).alias("drawn")
    )
    both = clicked.select("user_id", F.col("unclicked_before").alias("r"), F.lit(0).alias("drawn")).unionByName(draws)
    clicks_before = F.sum(1 - F.col("drawn")).over(reader.orderBy("r", "drawn").rowsBetween(Window.unboundedPreceding, 0))
    found = both.select("user_id", "drawn", (F.col("r") + clicks_before).alias("a")).where("drawn = 1")
    return labelled.unionByName(found.join(articles, "a").select("user_id", "article_id", F.lit(0).alias("label")))


# Reference SQL (DuckDB dialect) of the session check.
ARTICLE_SESSION_CHECK_SQL = """SELECT session_id, count(*) AS clicks, count(DISTINCT c) AS distinct_clicks, max(session_size)::INTEGER AS recorded,
       min(click_timestamp) AS first_click, min(session_start) AS start, count(DISTINCT user_id) AS users
FROM article_clicks c GROUP BY 1
HAVING max(session_size) <> count(DISTINCT c) OR min(click_timestamp) < min(session_start) OR count(DISTINCT user_id) > 1"""
