"""Marketplace event rows from nested browsing histories, and per-event window features.

Event order inside a session is the total order (event_timestamp, event_pos).  All per-event
features use windows partitioned by session_id: Spark plans one Exchange for all of them, running
frames (unbounded preceding .. 1 preceding) are evaluated incrementally, and bounded frames keep
at most n rows, so no feature is quadratic in the session length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.arrays import round_half_up
from sessionflow.functions.times import parse_iso_zoned



def session_order():
    """Window of a session in event order."""
    return Window.partitionBy("session_id").orderBy("event_timestamp", "event_pos")


def before():
    """Running frame of all earlier events of the session (current excluded)."""
    return session_order().rowsBetween(Window.unboundedPreceding, -1)


# Seconds after the last history event at which the synthetic purchase event is placed.
PURCHASE_DELAY_SECONDS = 30


def item_of(info) -> Column:
    """The event payload read as an integer item id (surrounding white space ignored), else null."""
    c = F.col(info) if isinstance(info, str) else info
    return c.try_cast("bigint")


def explode_sessions(lines: DataFrame) -> DataFrame:
    """One row per history element plus one synthetic purchase row per non-empty line.

    session_id = line_no; event_pos = 1-based array position (0 for the purchase); timestamps are
    parsed with their own zone into UTC (null when missing or impossible); the purchase is placed 30 s
    after the line's latest parsed time and carries item_bought as text.  Per-line work only: no
    shuffle.
    """
    parsed = F.transform(
        "user_history",
        lambda e, i: F.struct(
            (i + 1).cast("int").alias("event_pos"), parse_iso_zoned(e["event_timestamp"]).alias("event_timestamp"),
            e["event_info"].alias("event_info"), e["event_type"].alias("event_type"),
        ),
    )
    latest = F.array_max(F.transform("events", lambda e: e["event_timestamp"]))
    buy = F.struct(
        F.lit(0).alias("event_pos"), (latest + F.expr(f"INTERVAL {PURCHASE_DELAY_SECONDS} SECONDS")).alias("event_timestamp"),
        F.col("item_bought").cast("string").alias("event_info"), F.lit("buy").alias("event_type"),
    )
    lines = lines.where(F.size("user_history") > 0).select(F.col("line_no").alias("session_id"), "item_bought", parsed.alias("events"))
    return lines.select("session_id", F.inline(F.concat("events", F.array(buy))))


def unparsable_timestamps(lines: DataFrame) -> DataFrame:
    """Count of history elements whose timestamp text is present but cannot be parsed."""
    e = lines.select(F.explode("user_history").alias("e"))
    return e.agg(
        F.sum(F.when(F.col("e.event_timestamp").isNotNull() & parse_iso_zoned(F.col("e.event_timestamp")).isNull(), 1).otherwise(0))
        .cast("long")
        .alias("unparsable"),
        F.sum(F.when(F.col("e.event_timestamp").isNull(), 1).otherwise(0)).cast("long").alias("missing"),
    )


def timed(events: DataFrame) -> DataFrame:
    """Events with a parsed timestamp, plus ``item`` (integer payload) and ``is_view``."""
    item = item_of("event_info")
    return (
        events.filter(F.col("event_timestamp").isNotNull())
        .withColumn("item", item)
        .withColumn("is_view", (F.col("event_type") == "view") & item.isNotNull())
    )


def split_info(events: DataFrame) -> DataFrame:
    """event_search for searches, event_view (integer payload) for views and buys, is_click for views."""
    t = F.col("event_type")
    return events.select(
        "session_id",
        "event_pos",
        F.when(t == "search", F.col("event_info")).alias("event_search"),
        F.when(t.isin("view", "buy"), item_of("event_info")).alias("event_view"),
        F.when(t == "view", F.lit(1)).otherwise(F.lit(0)).alias("is_click"),
    )


def drop_immediate_repeats(events: DataFrame) -> DataFrame:
    """Drop non-purchase events whose item equals the item of the immediately previous event."""
    t = timed(events)
    prev_item = F.lag("item").over(session_order())
    repeat = F.coalesce(F.col("event_type") != "buy", F.lit(True)) & F.col("item").isNotNull() & (F.col("item") == prev_item)
    return t.withColumn("_rep", F.coalesce(repeat, F.lit(False))).filter(~F.col("_rep")).select(
        "session_id", "event_pos", "event_type", "event_info"
    )


def running_history(views: DataFrame, n: int = 10, pad: int = -1) -> DataFrame:
    """Per view: up to n latest earlier views, most recent first, right-padded (recent mode)."""
    frame = session_order().rowsBetween(-n, -1)
    earlier = F.collect_list("item").over(frame)
    return views.withColumn("_earlier", earlier).select(
        "session_id",
        "event_pos",
        "item",
        F.slice(F.concat(F.reverse("_earlier"), F.array_repeat(F.lit(pad).cast("long"), n)), 1, n).alias("history"),
        F.size("_earlier").cast("int").alias("hist_len"),
    )


def steps_and_gaps(events: DataFrame, epoch_seconds: int) -> DataFrame:
    """step, minute gap to the previous event, cumulative minutes and minutes since a fixed epoch."""
    secs = F.unix_timestamp("event_timestamp")
    gap = F.coalesce(F.floor((secs - F.lag(secs).over(session_order())) / 60).cast("long"), F.lit(0).cast("long"))
    running = session_order().rowsBetween(Window.unboundedPreceding, 0)
    return (
        events.withColumn("step", F.row_number().over(session_order()).cast("int"))
        .withColumn("gap_minutes", gap)
        .withColumn("cum_minutes", F.sum("gap_minutes").over(running).cast("long"))
        .withColumn("abs_minutes", F.floor((secs - F.lit(epoch_seconds)) / 60).cast("long"))
    )


def with_item_attributes(events: DataFrame, items: DataFrame, cols: list[str]) -> DataFrame:
    """Left join of catalogue attributes on the event's integer item (views only)."""
    dim = items.select(F.col("item_id").alias("_iid"), *[F.col(c).alias(f"item_{c}") for c in cols])
    joined = events.join(dim, F.col("item") == F.col("_iid"), "left").drop("_iid")
    for c in cols:
        joined = joined.withColumn(f"item_{c}", F.when(F.col("is_view"), F.col(f"item_{c}")))
    return joined


def previous_lags(events: DataFrame, items: DataFrame) -> DataFrame:
    """Previous event type; latest earlier view's item, domain, price; price of the second-latest
    earlier view minus that price."""
    e = with_item_attributes(timed(events), items, ["domain_id", "price"])
    view_struct = F.when(F.col("is_view"), F.struct(F.col("item").alias("i"), F.col("item_domain_id").alias("d"), F.col("item_price").alias("p")))
    e = e.withColumn("_v", view_struct)
    # at every row: the latest earlier view; at a view row this also is "the view before this view"
    e = e.withColumn("_prev_v", F.last("_v", ignorenulls=True).over(before()))
    marker = F.when(F.col("is_view"), F.struct(F.col("_v").alias("cur"), F.col("_prev_v").alias("before")))
    e = e.withColumn("_pv", F.last(marker, ignorenulls=True).over(before()))
    return e.select(
        "session_id",
        "event_pos",
        F.lag("event_type").over(session_order()).alias("prev_type"),
        F.col("_pv.cur.i").alias("prev_item"),
        F.col("_pv.cur.d").alias("prev_domain"),
        F.col("_pv.cur.p").alias("prev_price"),
        round_half_up(F.col("_pv.before.p") - F.col("_pv.cur.p"), 4).alias("price_diff"),
    )


def running_price_stats(views: DataFrame) -> DataFrame:
    """Over earlier views with a price: count, min, max, mean (4 decimals)."""
    n_prev = F.count("price").over(before())
    return views.select(
        "session_id",
        "event_pos",
        n_prev.cast("int").alias("n_prev"),
        F.min("price").over(before()).alias("min_price"),
        F.max("price").over(before()).alias("max_price"),
        round_half_up(F.avg("price").over(before()), 4).alias("mean_price"),
    )


def last_search(events: DataFrame) -> DataFrame:
    """Latest earlier search text of the session (the event's own search excluded)."""
    s = F.when((F.col("event_type") == "search") & F.col("event_info").isNotNull(), F.col("event_info"))
    return events.select("session_id", "event_pos", F.last(s, ignorenulls=True).over(before()).alias("last_search"))
