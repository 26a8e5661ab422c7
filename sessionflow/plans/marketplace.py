"""Jobs over the nested marketplace histories (session_logs) and the catalogue (item_meta).

Histories are flattened once (``explode_sessions``: per-line work, no shuffle); per-event features
are windows over session_id; catalogue attributes arrive by equi-joins on the item id (AQE
broadcasts the catalogue when its runtime size allows, else shuffles it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions import text as TX
from sessionflow.functions.arrays import round_half_up
from sessionflow.functions.times import ABS_MINUTES_EPOCH, parse_iso_zoned
from sessionflow.operators import events as E
from sessionflow.operators.ordering import global_row_number, smallest
from sessionflow.session import output_dir
from sessionflow.sources.sinks import write_table
from sessionflow.sources.tables import read_table

EVENT_TYPES = ("view", "search")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "session_logs")


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "item_meta")


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.explode_sessions(_lines(spark, base_dir))


def _timed(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.timed(_events(spark, base_dir))


def _views_with(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    views = _timed(spark, base_dir).filter("is_view")
    dim = _items(spark, base_dir).select(F.col("item_id").alias("item"), *cols)
    return views.join(dim, "item", "left")


def _out(spark: SparkSession, out_dir: str | None) -> str | None:
    return out_dir or output_dir(spark)


def explode_nested_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One event row per history element plus one synthetic purchase per non-empty line.

    When writing: the event table and a one-row count of unparsable / missing timestamps.
    """
    events = _events(spark, base_dir)
    out = _out(spark, out_dir)
    if out:
        write_table(E.unparsable_timestamps(_lines(spark, base_dir)), f"{out}/timestamp_problems")
        write_table(events, f"{out}/events")
        return spark.read.parquet(f"{out}/events")
    return events


def split_event_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search text and viewed item as separate columns, with a click flag."""
    return E.split_info(_events(spark, base_dir))


def drop_immediate_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events without immediate repeats of the previously viewed item (purchases always kept)."""
    return E.drop_immediate_repeats(_events(spark, base_dir))


def running_item_history(spark: SparkSession, base_dir: str, n: int = 10, pad: int = -1) -> DataFrame:
    """Each view with its n most recent earlier views, padded."""
    return E.running_history(_timed(spark, base_dir).filter("is_view"), n, pad)


def session_step_and_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step number and minute gaps of every event, synthetic purchases included."""
    return E.steps_and_gaps(_timed(spark, base_dir), ABS_MINUTES_EPOCH).select(
        "session_id", "event_pos", "step", "gap_minutes", "cum_minutes", "abs_minutes"
    )


def previous_event_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """What came just before each event: previous type and the previously viewed item's attributes."""
    return E.previous_lags(_events(spark, base_dir), _items(spark, base_dir))


def running_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running min / max / mean of the prices of earlier views, per view."""
    return E.running_price_stats(_views_with(spark, base_dir, ["price"]))


def last_search_before_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest earlier search text carried to every event."""
    return E.last_search(_timed(spark, base_dir))


def scaled_price(spark: SparkSession, base_dir: str) -> Column:
    """The column ``price`` as a z-score against the prices of all priced view events (sample deviation)."""
    priced = _views_with(spark, base_dir, ["price"])
    stats = priced.agg(F.struct(F.avg("price").alias("m"), F.stddev_samp("price").alias("s"))).scalar()
    return F.when((stats["s"].isNull()) | (stats["s"] == 0), F.lit(None).cast("double")).otherwise(
        round_half_up((F.col("price") - stats["m"]) / stats["s"], 4)
    )


def price_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price z-score of each priced view."""
    priced = _views_with(spark, base_dir, ["price"]).filter(F.col("price").isNotNull())
    return priced.select("session_id", "event_pos", "price", scaled_price(spark, base_dir).alias("z"))


def history_mode_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per history: dominant domain of the viewed items, its count, new-vs-used share, view share.

    The mode is taken from per-(session, domain) counts (an aggregation, not an in-memory list);
    ties go to the smallest domain by string order.
    """
    timed = _timed(spark, base_dir)
    views = _views_with(spark, base_dir, ["domain_id", "condition"])
    dom = (
        views.filter(F.col("domain_id").isNotNull())
        .groupBy("session_id", "domain_id")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("session_id")
        .agg(F.min(F.struct((-F.col("c")).alias("nc"), F.col("domain_id").alias("d"))).alias("m"))
        .select("session_id", F.col("m.d").alias("domain_mode"), (-F.col("m.nc")).cast("int").alias("mode_count"))
    )
    cond = views.groupBy("session_id").agg(
        F.sum(F.when(F.col("condition") == "new", 1).otherwise(0)).cast("int").alias("n_new"),
        F.sum(F.when(F.col("condition") == "used", 1).otherwise(0)).cast("int").alias("n_used"),
    )
    counts = timed.groupBy("session_id").agg(
        F.sum(F.when(F.col("is_view"), 1).otherwise(0)).alias("n_views"),
        F.sum(F.when(F.col("event_type") == "search", 1).otherwise(0)).alias("n_search"),
    )
    j = counts.join(dom, "session_id", "left").join(cond, "session_id", "left")
    n_new = F.coalesce("n_new", F.lit(0))
    n_used = F.coalesce("n_used", F.lit(0))
    return j.select(
        "session_id",
        F.coalesce("domain_mode", F.lit("")).alias("domain_mode"),
        F.coalesce("mode_count", F.lit(0)).cast("int").alias("mode_count"),
        n_new.cast("int").alias("n_new"),
        n_used.cast("int").alias("n_used"),
        F.when(n_new == 0, F.lit(0.0)).otherwise(round_half_up(n_new / (n_new + n_used), 2)).alias("new_share"),
        F.when(F.col("n_views") == 0, F.lit(0.0)).otherwise(round_half_up(F.col("n_views") / (F.col("n_views") + F.col("n_search")), 2)).alias(
            "view_share"
        ),
    )


def item_repeat_in_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each view: earlier views of the same item, domain and category, and the step of the last earlier view."""
    steps = E.steps_and_gaps(_timed(spark, base_dir), ABS_MINUTES_EPOCH)
    dim = _items(spark, base_dir).select(F.col("item_id").alias("item"), "domain_id", "category_id")
    with_last = steps.withColumn("last_view_step", F.last(F.when(F.col("is_view"), F.col("step")), ignorenulls=True).over(E.before()))
    views = with_last.filter("is_view").join(dim, "item", "left")

    def seen(key: str) -> F.Column:
        w = Window.partitionBy("session_id", key).orderBy("event_timestamp", "event_pos")
        return (F.row_number().over(w) - 1).cast("int")

    return views.select(
        "session_id",
        "event_pos",
        seen("item").alias("item_seen"),
        F.when(F.col("domain_id").isNull(), F.lit(0)).otherwise(seen("domain_id")).cast("int").alias("domain_seen"),
        F.when(F.col("category_id").isNull(), F.lit(0)).otherwise(seen("category_id")).cast("int").alias("category_seen"),
        F.col("last_view_step").cast("int").alias("last_view_step"),
    )


def last_text_feature(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The text of each event (search query, or title of a known viewed item) as n padded tokens."""
    timed = _timed(spark, base_dir)
    dim = _items(spark, base_dir).select(F.col("item_id").alias("item"), "title")
    j = timed.join(dim, "item", "left")
    txt = F.when(F.col("event_type") == "search", F.col("event_info")).when(F.col("is_view"), F.col("title"))
    return j.select("session_id", "event_pos", TX.padded_tokens(txt, n).alias("tokens"))


def recent_search_token_window(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Token lists of the up to ``size`` events before each event, oldest first."""
    timed = _timed(spark, base_dir)
    toks = F.when((F.col("event_type") == "search") & F.col("event_info").isNotNull(), TX.tokens("event_info")).otherwise(
        F.array(F.lit(TX.PAD_TOKEN))
    )
    return timed.withColumn("_t", toks).select(
        "session_id", "event_pos", F.collect_list("_t").over(E.session_order().rowsBetween(-size, -1)).alias("window")
    )


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    searches = (
        _events(spark, base_dir)
        .filter((F.col("event_type") == "search") & F.col("event_info").isNotNull() & (F.col("event_pos") > 0))
        .select(F.lit("search").alias("source"), "session_id", F.col("event_pos").alias("pos"), F.col("event_info").alias("text"))
    )
    titles = _items(spark, base_dir).select(
        F.lit("title").alias("source"), F.col("item_id").alias("session_id"), F.lit(0).alias("pos"), F.col("title").alias("text")
    )
    return searches.unionByName(titles)


def tokenize_search_texts(spark: SparkSession, base_dir: str, out_dir: str | None = None, min_count: int = 2) -> DataFrame:
    """Normalised word tokens of every search text and item title; when writing, also the vocabulary."""
    toks = _texts(spark, base_dir).select("source", "session_id", F.col("pos").cast("int").alias("pos"), TX.tokens("text").alias("tokens"))
    out = _out(spark, out_dir)
    if out:
        write_table(toks, f"{out}/text_tokens")
        toks = spark.read.parquet(f"{out}/text_tokens")
        write_table(token_vocabulary(toks, min_count), f"{out}/token_vocabulary")
    return toks


def token_vocabulary(toks: DataFrame, min_count: int = 2) -> DataFrame:
    """Tokens with >= min_count occurrences, ids from 2 by (count desc, token); 1 = 'UNK', 0 = padding."""
    counts = toks.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    kept = counts.filter(F.col("count") >= min_count)
    return global_row_number(kept, [F.col("count").desc(), F.col("token")], "id", start=2).select(
        "token", F.col("id").cast("int").alias("id"), F.col("count").cast("long").alias("count")
    )


def build_token_vocabulary(spark: SparkSession, base_dir: str, out_dir: str | None = None, min_count: int = 2) -> DataFrame:
    """Every text encoded as vocabulary ids (unknown tokens 1); when writing, also the vocabulary table."""
    toks = tokenize_search_texts(spark, base_dir)
    vocab = token_vocabulary(toks, min_count)
    out = _out(spark, out_dir)
    if out:
        write_table(vocab, f"{out}/token_vocabulary")
        vocab = spark.read.parquet(f"{out}/token_vocabulary")
    exploded = toks.select("source", "session_id", "pos", F.posexplode("tokens").alias("i", "token"))
    ided = exploded.join(vocab.select("token", "id"), "token", "left").withColumn("id", F.coalesce("id", F.lit(1)))
    return ided.groupBy("source", "session_id", "pos").agg(F.array_sort(F.collect_list(F.struct("i", "id"))).alias("_s")).select(
        "source", "session_id", "pos", F.transform("_s", lambda s: s["id"]).cast("array<int>").alias("ids")
    )


def encode_text_characters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item titles as arrays of character indexes."""
    return _items(spark, base_dir).select("item_id", TX.char_codes("title").alias("codes"))


def _dictionary_values(spark: SparkSession, base_dir: str) -> DataFrame:
    items = _items(spark, base_dir)
    parts = [items.select(F.lit(c).alias("dictionary"), F.col(c).alias("value")) for c in ("category_id", "condition", "domain_id")]
    types = _lines(spark, base_dir).select(F.lit("event_type").alias("dictionary"), F.explode("user_history.event_type").alias("value"))
    buy = spark.createDataFrame([("event_type", "buy")], "dictionary string, value string")
    out = parts[0]
    for p in parts[1:] + [types, buy]:
        out = out.unionByName(p)
    return out.filter(F.col("value").isNotNull()).distinct()


def value_dictionaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """(dictionary, value, idx): per dictionary, distinct values in code point order numbered 1..k.

    Numbered by one global order over (dictionary, value) and shifted by each dictionary's first
    number, so no dictionary is sorted inside one task.
    """
    numbered = global_row_number(_dictionary_values(spark, base_dir), ["dictionary", "value"], "_g")
    # one row per dictionary name: a fixed handful, safe to broadcast at any scale
    first = numbered.groupBy("dictionary").agg(F.min("_g").alias("_f"))
    return numbered.join(F.broadcast(first), "dictionary").select(
        "dictionary", "value", (F.col("_g") - F.col("_f") + 1).cast("int").alias("idx")
    )


def build_value_dictionaries(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense alphabetical ids of category, condition, domain and event type values.

    When writing: one table per dictionary, and items / events with the ids joined back.
    """
    dicts = value_dictionaries(spark, base_dir)
    out = _out(spark, out_dir)
    if out:
        write_table(dicts, f"{out}/dictionaries", partition_by=["dictionary"])
        dicts = spark.read.parquet(f"{out}/dictionaries").select("dictionary", "value", "idx")
        write_table(encode_items(_items(spark, base_dir), dicts), f"{out}/items_encoded")
        write_table(encode_events(spark, base_dir, dicts), f"{out}/events_encoded")
    return dicts


def _dict(dicts: DataFrame, name: str, alias: str) -> DataFrame:
    return dicts.filter(F.col("dictionary") == name).select(F.col("value").alias(f"_{alias}_v"), F.col("idx").alias(alias))


def encode_items(items: DataFrame, dicts: DataFrame) -> DataFrame:
    out = items
    for col, alias in (("category_id", "category_idx"), ("condition", "condition_idx"), ("domain_id", "domain_idx")):
        d = _dict(dicts, col, alias)
        out = out.join(d, F.col(col) == F.col(f"_{alias}_v"), "left").drop(f"_{alias}_v")
    return out


def encode_events(spark: SparkSession, base_dir: str, dicts: DataFrame) -> DataFrame:
    timed = _timed(spark, base_dir)
    items = encode_items(_items(spark, base_dir), dicts).select(F.col("item_id").alias("item"), "category_idx", "condition_idx", "domain_idx")
    t = _dict(dicts, "event_type", "type_idx")
    j = timed.join(t, F.col("event_type") == F.col("_type_idx_v"), "left").join(items, "item", "left")
    return j.select(
        "session_id",
        "event_pos",
        F.col("type_idx").cast("int").alias("type_idx"),
        *[F.when(F.col("is_view"), F.col(c)).cast("int").alias(c) for c in ("category_idx", "condition_idx", "domain_idx")],
    )


def encode_events_with_dictionaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every timed event with dictionary ids of its type and, for views, of its item's attributes."""
    return encode_events(spark, base_dir, value_dictionaries(spark, base_dir))


def global_event_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """All timed events numbered 1..N in one global (event_timestamp, session_id, event_pos) order."""
    timed = _timed(spark, base_dir).select("session_id", "event_pos", "event_timestamp")
    return global_row_number(timed, ["event_timestamp", "session_id", "event_pos"], "event_idx").select(
        "session_id", "event_pos", "event_idx"
    )


def holdout_split(lines: DataFrame, test_size: int = 5000) -> DataFrame:
    """'test' for the last test_size lines by line_no, else 'train' (cut found by a top-k, no global sort)."""
    cut = lines.select("line_no").orderBy(F.col("line_no").desc()).limit(test_size).select(F.min("line_no")).scalar()
    return lines.select("line_no", F.when(F.col("line_no") >= cut, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def split_holdout_lines(spark: SparkSession, base_dir: str, test_size: int = 5000) -> DataFrame:
    """Hold out the last test_size history lines as the local test set."""
    return holdout_split(_lines(spark, base_dir), test_size)


def _feature_rows(spark: SparkSession, base_dir: str, test_size: int) -> DataFrame:
    steps = E.steps_and_gaps(_timed(spark, base_dir), ABS_MINUTES_EPOCH)
    dim = _items(spark, base_dir).select(F.col("item_id").alias("item"), F.col("price").alias("_price"))
    rows = steps.join(dim, "item", "left").withColumn("price", F.when(F.col("is_view"), F.col("_price")))
    split = holdout_split(_lines(spark, base_dir), test_size).withColumnRenamed("line_no", "session_id")
    return rows.join(split, "session_id", "left").select(
        "session_id", "event_pos", "price", F.col("step").cast("double").alias("step"), F.col("cum_minutes").cast("double").alias("cum_minutes"), "split"
    )


SCALED_FEATURES = ("price", "step", "cum_minutes")


def minmax_scale_features(spark: SparkSession, base_dir: str, test_size: int = 5000) -> DataFrame:
    """[price, step, cum_minutes] scaled to 0..1 with bounds fitted on train lines (3 decimals)."""
    rows = _feature_rows(spark, base_dir, test_size)
    fit = rows.filter(F.col("split") == "train")
    b = fit.agg(F.struct(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in SCALED_FEATURES])).scalar()

    def scale(c):
        lo, hi = b[c]["lo"], b[c]["hi"]
        return F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(round_half_up((F.col(c) - lo) / (hi - lo), 3))

    return rows.select("session_id", "event_pos", F.array(*[scale(c) for c in SCALED_FEATURES]).alias("features"))


def standardize_features(spark: SparkSession, base_dir: str, test_size: int = 5000) -> DataFrame:
    """[price, step, cum_minutes] standardised with train-line mean and population deviation."""
    rows = _feature_rows(spark, base_dir, test_size)
    fit = rows.filter(F.col("split") == "train")
    b = fit.agg(F.struct(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c) for c in SCALED_FEATURES])).scalar()

    def scale(c):
        m, s = b[c]["m"], b[c]["s"]
        return F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(s == 0, F.lit(0.0)).otherwise((F.col(c) - m) / s)

    return rows.select("session_id", "event_pos", F.array(*[scale(c) for c in SCALED_FEATURES]).alias("features"))


# Class indexes reserved before the first purchase class (weight 0).
RESERVED_CLASSES = 3


def class_weights_by_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inverse-frequency weights of purchase classes, numbered from 3 by ascending item id; 0..2 reserved."""
    counts = _lines(spark, base_dir).filter(F.col("item_bought").isNotNull()).groupBy("item_bought").agg(F.count(F.lit(1)).alias("n"))
    numbered = global_row_number(counts, ["item_bought"], "class_idx", start=RESERVED_CLASSES)
    classes = numbered.select(
        F.col("class_idx").cast("int").alias("class_idx"), F.col("item_bought").alias("class_item"), (F.lit(1.0) / F.col("n")).alias("weight")
    )
    reserved = spark.createDataFrame([(i, None, 0.0) for i in range(RESERVED_CLASSES)], "class_idx int, class_item bigint, weight double")
    return reserved.unionByName(classes)


def domain_frequency_histogram(spark: SparkSession, base_dir: str, cap: int = 100) -> DataFrame:
    """How many catalogue domains have each (capped) purchase count, with a log10 bucket."""
    items = _items(spark, base_dir).select("item_id", "domain_id")
    domains = items.filter(F.col("domain_id").isNotNull()).select("domain_id").distinct()
    buys = (
        _lines(spark, base_dir)
        .filter(F.col("item_bought").isNotNull())
        .join(items, F.col("item_bought") == F.col("item_id"))
        .filter(F.col("domain_id").isNotNull())
        .groupBy("domain_id")
        .agg(F.count(F.lit(1)).alias("buys"))
    )
    per = domains.join(buys, "domain_id", "left").select(F.least(F.coalesce("buys", F.lit(0)), F.lit(cap)).cast("long").alias("capped"))
    return per.groupBy("capped").agg(F.count(F.lit(1)).cast("long").alias("domains")).select(
        "capped", "domains", F.when(F.col("capped") > 0, F.floor(F.log10("capped"))).cast("int").alias("log_bucket")
    )


def validate_session_logs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Findings per line (event_pos 0) and per event; when writing, the quarantine and the clean lines."""
    lines = _lines(spark, base_dir)
    known = _items(spark, base_dir).select(F.col("item_id").alias("_known"))
    line_findings = (
        lines.select("line_no", "item_bought", F.size("user_history").alias("_n"))
        .join(known, F.col("item_bought") == F.col("_known"), "left")
        .select(
            "line_no",
            F.lit(0).alias("event_pos"),
            F.explode(
                F.array_compact(
                    F.array(
                        F.when(F.col("_n") == 0, F.lit("empty_history")),
                        F.when(F.col("item_bought").isNotNull() & F.col("_known").isNull(), F.lit("unknown_target")),
                    )
                )
            ).alias("reason"),
        )
    )
    ev = lines.select("line_no", F.posexplode("user_history").alias("_p", "e")).select(
        "line_no",
        (F.col("_p") + 1).cast("int").alias("event_pos"),
        F.col("e.event_type").alias("t"),
        F.col("e.event_info").alias("info"),
        F.col("e.event_timestamp").alias("ts"),
        E.item_of(F.col("e.event_info")).alias("item"),
    )
    ev = ev.join(known, F.col("item") == F.col("_known"), "left")
    event_findings = ev.select(
        "line_no",
        "event_pos",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("t").isNull(), F.lit("null_type")),
                    F.when(F.col("t").isNotNull() & ~F.col("t").isin(*EVENT_TYPES), F.lit("bad_type")),
                    F.when(parse_iso_zoned(F.col("ts")).isNull(), F.lit("bad_timestamp")),
                    F.when(F.col("info").isNull(), F.lit("null_info")),
                    F.when((F.col("t") == "view") & F.col("_known").isNull(), F.lit("unknown_item")),
                )
            )
        ).alias("reason"),
    )
    findings = line_findings.unionByName(event_findings).select("line_no", F.col("event_pos").cast("int").alias("event_pos"), "reason")
    out = _out(spark, out_dir)
    if out:
        write_table(findings, f"{out}/quarantine")
        findings = spark.read.parquet(f"{out}/quarantine")
        write_table(lines.join(findings.select("line_no").distinct(), "line_no", "left_anti"), f"{out}/clean_lines")
    return findings


# Reference SQL (DuckDB dialect, tables registered under their names) stating what some jobs return.

_EVENTS_SQL = """raw AS (
  SELECT line_no, item_bought, unnest(user_history) AS e, generate_subscripts(user_history, 1) AS p FROM session_logs),
ev AS (
  SELECT line_no AS session_id, p::INTEGER AS event_pos,
         (try_cast(e.event_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS event_timestamp,
         e.event_info AS event_info, e.event_type AS event_type
  FROM raw
  UNION ALL
  SELECT line_no, 0, max(try_cast(e.event_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC') + INTERVAL 30 SECOND,
         any_value(item_bought)::VARCHAR, 'buy'
  FROM raw GROUP BY line_no),
tv AS (
  SELECT *, CASE WHEN regexp_full_match(trim(event_info), '[+-]?[0-9]+') THEN try_cast(trim(event_info) AS BIGINT) END AS item
  FROM ev WHERE event_timestamp IS NOT NULL),
t AS (SELECT *, (event_type = 'view' AND item IS NOT NULL) AS is_view FROM tv)"""

EXPLODED_EVENTS_SQL = f"""WITH {_EVENTS_SQL}
SELECT session_id, event_pos, event_timestamp, event_info, event_type FROM ev"""

SPLIT_EVENT_INFO_SQL = f"""WITH {_EVENTS_SQL}
SELECT session_id, event_pos,
       CASE WHEN event_type = 'search' THEN event_info END AS event_search,
       CASE WHEN event_type IN ('view', 'buy') AND regexp_full_match(trim(event_info), '[+-]?[0-9]+')
            THEN try_cast(trim(event_info) AS BIGINT) END AS event_view,
       CASE WHEN event_type = 'view' THEN 1 ELSE 0 END AS is_click
FROM ev"""

DROP_IMMEDIATE_REPEATS_SQL = f"""WITH {_EVENTS_SQL},
l AS (SELECT *, lag(item) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_pos) AS prev_item FROM t)
SELECT session_id, event_pos, event_type, event_info FROM l
WHERE NOT (coalesce(event_type <> 'buy', true) AND item IS NOT NULL AND prev_item IS NOT NULL AND item = prev_item)"""

RUNNING_ITEM_HISTORY_SQL = f"""WITH {_EVENTS_SQL},
v AS (SELECT * FROM t WHERE is_view),
h AS (SELECT session_id, event_pos, item,
             list(item) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_pos
                              ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS e
      FROM v)
SELECT session_id, event_pos, item,
       list_resize(list_reverse(coalesce(e, [])), 10, -1) AS history, len(coalesce(e, []))::INTEGER AS hist_len
FROM h"""

STEP_AND_GAPS_SQL = f"""WITH {_EVENTS_SQL},
s AS (SELECT *, epoch(date_trunc('second', event_timestamp))::BIGINT AS sec,
             row_number() OVER w AS step,
             coalesce(floor((epoch(date_trunc('second', event_timestamp)) - lag(epoch(date_trunc('second', event_timestamp))) OVER w) / 60), 0)::BIGINT AS gap
      FROM t WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp, event_pos))
SELECT session_id, event_pos, step::INTEGER AS step, gap AS gap_minutes,
       sum(gap) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_pos ROWS UNBOUNDED PRECEDING)::BIGINT AS cum_minutes,
       floor((sec - 1546308000) / 60)::BIGINT AS abs_minutes
FROM s"""

PREVIOUS_EVENT_LAGS_SQL = f"""WITH {_EVENTS_SQL},
j AS (SELECT t.*, i.domain_id, i.price,
             CASE WHEN is_view THEN sum(CASE WHEN is_view THEN 1 ELSE 0 END) OVER w END AS vrank,
             sum(CASE WHEN is_view THEN 1 ELSE 0 END) OVER w - CASE WHEN is_view THEN 1 ELSE 0 END AS before
      FROM t LEFT JOIN item_meta i ON i.item_id = t.item
      WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp, event_pos ROWS UNBOUNDED PRECEDING)),
v AS (SELECT session_id, vrank, item, domain_id, price FROM j WHERE is_view)
SELECT j.session_id, j.event_pos,
       lag(j.event_type) OVER (PARTITION BY j.session_id ORDER BY j.event_timestamp, j.event_pos) AS prev_type,
       v1.item AS prev_item, v1.domain_id AS prev_domain, v1.price AS prev_price,
       round(v2.price - v1.price, 4) AS price_diff
FROM j LEFT JOIN v v1 ON v1.session_id = j.session_id AND v1.vrank = j.before
       LEFT JOIN v v2 ON v2.session_id = j.session_id AND v2.vrank = j.before - 1"""

RUNNING_PRICE_STATS_SQL = f"""WITH {_EVENTS_SQL},
v AS (SELECT t.*, i.price FROM t LEFT JOIN item_meta i ON i.item_id = t.item WHERE is_view)
SELECT session_id, event_pos, count(price) OVER w::INTEGER AS n_prev, min(price) OVER w AS min_price,
       max(price) OVER w AS max_price, round(avg(price) OVER w, 4) AS mean_price
FROM v WINDOW w AS (PARTITION BY session_id ORDER BY event_timestamp, event_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

LAST_SEARCH_SQL = f"""WITH {_EVENTS_SQL}
SELECT session_id, event_pos,
       last(CASE WHEN event_type = 'search' THEN event_info END IGNORE NULLS) OVER (
         PARTITION BY session_id ORDER BY event_timestamp, event_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_search
FROM t"""

PRICE_ZSCORE_SQL = f"""WITH {_EVENTS_SQL},
v AS (SELECT t.session_id, t.event_pos, i.price FROM t JOIN item_meta i ON i.item_id = t.item WHERE is_view AND i.price IS NOT NULL),
s AS (SELECT avg(price) AS m, stddev_samp(price) AS sd FROM v)
SELECT session_id, event_pos, price, CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE round((price - m) / sd, 4) END AS z FROM v, s"""

HISTORY_MODE_SQL = f"""WITH {_EVENTS_SQL},
v AS (SELECT t.session_id, i.domain_id, i.condition FROM t LEFT JOIN item_meta i ON i.item_id = t.item WHERE is_view),
dc AS (SELECT session_id, domain_id, count(*) AS c FROM v WHERE domain_id IS NOT NULL GROUP BY 1, 2),
dm AS (SELECT session_id, domain_id, c FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY c DESC, domain_id) AS r FROM dc) WHERE r = 1),
cn AS (SELECT session_id, sum(CASE WHEN condition = 'new' THEN 1 ELSE 0 END) AS n_new, sum(CASE WHEN condition = 'used' THEN 1 ELSE 0 END) AS n_used FROM v GROUP BY 1),
ct AS (SELECT session_id, sum(CASE WHEN is_view THEN 1 ELSE 0 END) AS nv, sum(CASE WHEN event_type = 'search' THEN 1 ELSE 0 END) AS ns FROM t GROUP BY 1)
SELECT ct.session_id, coalesce(dm.domain_id, '') AS domain_mode, coalesce(dm.c, 0)::INTEGER AS mode_count,
       coalesce(n_new, 0)::INTEGER AS n_new, coalesce(n_used, 0)::INTEGER AS n_used,
       CASE WHEN coalesce(n_new, 0) = 0 THEN 0.0 ELSE round(n_new / (n_new + n_used), 2) END AS new_share,
       CASE WHEN nv = 0 THEN 0.0 ELSE round(nv / (nv + ns), 2) END AS view_share
FROM ct LEFT JOIN dm USING (session_id) LEFT JOIN cn USING (session_id)"""

ITEM_REPEAT_SQL = f"""WITH {_EVENTS_SQL},
s AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_pos) AS step FROM t),
l AS (SELECT *, last(CASE WHEN is_view THEN step END IGNORE NULLS) OVER (
        PARTITION BY session_id ORDER BY event_timestamp, event_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lvs FROM s),
v AS (SELECT l.*, i.domain_id, i.category_id FROM l LEFT JOIN item_meta i ON i.item_id = l.item WHERE is_view)
SELECT session_id, event_pos,
       (row_number() OVER (PARTITION BY session_id, item ORDER BY event_timestamp, event_pos) - 1)::INTEGER AS item_seen,
       CASE WHEN domain_id IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY session_id, domain_id ORDER BY event_timestamp, event_pos) - 1 END::INTEGER AS domain_seen,
       CASE WHEN category_id IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY session_id, category_id ORDER BY event_timestamp, event_pos) - 1 END::INTEGER AS category_seen,
       lvs::INTEGER AS last_view_step
FROM v"""

GLOBAL_EVENT_INDEX_SQL = f"""WITH {_EVENTS_SQL}
SELECT session_id, event_pos, row_number() OVER (ORDER BY event_timestamp, session_id, event_pos)::BIGINT AS event_idx FROM t"""

HOLDOUT_SPLIT_SQL = """SELECT line_no, CASE WHEN row_number() OVER (ORDER BY line_no DESC) <= 5000 THEN 'test' ELSE 'train' END AS split FROM session_logs"""

CLASS_WEIGHTS_SQL = """WITH c AS (SELECT item_bought, count(*) AS n FROM session_logs WHERE item_bought IS NOT NULL GROUP BY 1)
SELECT * FROM (VALUES (0, NULL::BIGINT, 0.0), (1, NULL, 0.0), (2, NULL, 0.0)) r(class_idx, class_item, weight)
UNION ALL
SELECT (row_number() OVER (ORDER BY item_bought) + 2)::INTEGER, item_bought, 1.0 / n FROM c"""

DOMAIN_HISTOGRAM_SQL = """WITH d AS (SELECT DISTINCT domain_id FROM item_meta WHERE domain_id IS NOT NULL),
b AS (SELECT i.domain_id, count(*) AS buys FROM session_logs s JOIN item_meta i ON i.item_id = s.item_bought GROUP BY 1),
c AS (SELECT least(coalesce(b.buys, 0), 100)::BIGINT AS capped FROM d LEFT JOIN b USING (domain_id))
SELECT capped, count(*)::BIGINT AS domains, CASE WHEN capped > 0 THEN floor(log10(capped)) END::INTEGER AS log_bucket FROM c GROUP BY 1"""

VALUE_DICTIONARIES_SQL = """WITH v AS (
  SELECT 'category_id' AS dictionary, category_id AS value FROM item_meta
  UNION SELECT 'condition', condition FROM item_meta
  UNION SELECT 'domain_id', domain_id FROM item_meta
  UNION SELECT 'event_type', unnest(user_history).event_type FROM session_logs
  UNION SELECT 'event_type', 'buy')
SELECT dictionary, value, row_number() OVER (PARTITION BY dictionary ORDER BY value COLLATE "C")::INTEGER AS idx
FROM (SELECT DISTINCT * FROM v WHERE value IS NOT NULL)"""

ENCODED_EVENTS_SQL = f"""WITH {_EVENTS_SQL}, d AS ({VALUE_DICTIONARIES_SQL})
SELECT t.session_id, t.event_pos, dt.idx AS type_idx,
       CASE WHEN is_view THEN dc.idx END AS category_idx, CASE WHEN is_view THEN dn.idx END AS condition_idx,
       CASE WHEN is_view THEN dd.idx END AS domain_idx
FROM t LEFT JOIN d dt ON dt.dictionary = 'event_type' AND dt.value = t.event_type
       LEFT JOIN item_meta i ON i.item_id = t.item
       LEFT JOIN d dc ON dc.dictionary = 'category_id' AND dc.value = i.category_id
       LEFT JOIN d dn ON dn.dictionary = 'condition' AND dn.value = i.condition
       LEFT JOIN d dd ON dd.dictionary = 'domain_id' AND dd.value = i.domain_id"""

VALIDATION_FINDINGS_SQL = """WITH raw AS (SELECT line_no, unnest(user_history) AS e, generate_subscripts(user_history, 1) AS p FROM session_logs),
f AS (
  SELECT line_no, 0 AS event_pos, 'empty_history' AS reason FROM session_logs WHERE len(user_history) = 0
  UNION ALL SELECT line_no, 0, 'unknown_target' FROM session_logs
    WHERE item_bought IS NOT NULL AND item_bought NOT IN (SELECT item_id FROM item_meta)
  UNION ALL SELECT line_no, p, 'null_type' FROM raw WHERE e.event_type IS NULL
  UNION ALL SELECT line_no, p, 'bad_type' FROM raw WHERE e.event_type NOT IN ('view', 'search')
  UNION ALL SELECT line_no, p, 'bad_timestamp' FROM raw WHERE try_cast(e.event_timestamp AS TIMESTAMPTZ) IS NULL
  UNION ALL SELECT line_no, p, 'null_info' FROM raw WHERE e.event_info IS NULL
  UNION ALL SELECT line_no, p, 'unknown_item' FROM raw WHERE e.event_type = 'view'
    AND coalesce(try_cast(trim(e.event_info) AS BIGINT) NOT IN (SELECT item_id FROM item_meta), true))
SELECT line_no, event_pos::INTEGER AS event_pos, reason FROM f"""


def rank_most_popular(spark: SparkSession, base_dir: str, out_dir: str | None = None, test_size: int = 5000, size: int = 100) -> DataFrame:
    """Most bought catalogue items (train lines) for every held-out line; never-bought items fill by id.

    When writing: the lists and the item popularity table.
    """
    lines = _lines(spark, base_dir)
    split = holdout_split(lines, test_size)
    catalogue = _items(spark, base_dir).select(F.col("item_id").alias("item"))
    train_buys = lines.join(split.filter(F.col("split") == "train"), "line_no", "left_semi").select(F.col("item_bought").alias("item"))
    pop = train_buys.join(catalogue, "item", "left_semi").groupBy("item").agg(F.count(F.lit(1)).alias("popularity"))
    ranked = catalogue.join(pop, "item", "left").withColumn("popularity", F.coalesce("popularity", F.lit(0)).cast("long"))
    top = ranked.orderBy(F.col("popularity").desc(), F.col("item")).limit(size)
    top_list = top.agg(F.transform(F.array_sort(F.collect_list(F.struct((-F.col("popularity")).alias("k"), "item"))), lambda s: s["item"])).scalar()
    lists = split.filter(F.col("split") == "test").select("line_no", top_list.alias("items"))
    out = _out(spark, out_dir)
    if out:
        write_table(ranked, f"{out}/item_popularity")
        write_table(lists, f"{out}/popular_lists")
        return spark.read.parquet(f"{out}/popular_lists")
    return lists


def _uniform(*cols, seed: int) -> F.Column:
    """A reproducible uniform number in (0, 1) from a hash of the columns and the seed."""
    m = float(1 << 52)
    return (F.pmod(F.xxhash64(*cols, F.lit(seed)), F.lit(1 << 52)).cast("double") + F.lit(1.0)) / F.lit(m + 2.0)


def sample_domain_balanced_views(spark: SparkSession, base_dir: str, n_views: int = 300000, val_share: float = 0.2, seed: int = 5) -> DataFrame:
    """All purchases plus ``n_views`` view events drawn without replacement with weight 1 / (views of the
    same domain), split into train / val.

    Weighted sampling without replacement by exponential keys (Efraimidis-Spirakis): key =
    -ln(u) / weight with u from a seeded hash, the n smallest keys win.  'val' marks a hash-chosen share of the
    drawn views and of the purchases.
    """
    events = _events(spark, base_dir).withColumn("item", E.item_of("event_info"))
    known = _items(spark, base_dir).select(F.col("item_id").alias("item"), "domain_id")
    rows = events.join(known, "item")
    buys = rows.filter(F.col("event_type") == "buy")
    views = rows.filter(F.col("event_type") == "view")
    per_domain = views.groupBy("domain_id").agg(F.count(F.lit(1)).alias("_dn"))
    # null domains form one group of their own: null-safe equality on the join key
    keyed = views.join(per_domain, views["domain_id"].eqNullSafe(per_domain["domain_id"])).drop(per_domain["domain_id"])
    keyed = keyed.withColumn("_key", -F.log(_uniform("session_id", "event_pos", seed=seed)) * F.col("_dn"))
    drawn = smallest(keyed.select("session_id", "event_pos", "event_type", "_key"), "_key", ["session_id", "event_pos"], n_views)
    chosen = drawn.select("session_id", "event_pos", "event_type").unionByName(buys.select("session_id", "event_pos", "event_type"))
    val = _uniform("session_id", "event_pos", seed=seed + 1) < F.lit(val_share)
    return chosen.withColumn("set", F.when(val, F.lit("val")).otherwise(F.lit("train")))


_SCALED_ROWS_SQL = f"""WITH rows AS (
  SELECT s.session_id, s.event_pos, m.price, s.step, s.cum_minutes, h.split = 'train' AS train
  FROM ({STEP_AND_GAPS_SQL}) s JOIN ({EXPLODED_EVENTS_SQL}) e ON e.session_id = s.session_id AND e.event_pos = s.event_pos
  LEFT JOIN item_meta m ON e.event_type = 'view' AND m.item_id = try_cast(trim(e.event_info) AS BIGINT)
  JOIN ({HOLDOUT_SPLIT_SQL}) h ON h.line_no = s.session_id)"""

STANDARDIZED_SQL = f"""{_SCALED_ROWS_SQL},
fit AS (SELECT avg(price) AS p, stddev_pop(price) AS ps, avg(step) AS s, stddev_pop(step) AS ss, avg(cum_minutes) AS c, stddev_pop(cum_minutes) AS cs FROM rows WHERE train)
SELECT session_id, event_pos, [(price - p) / ps, (step - s) / ss, (cum_minutes - c) / cs] AS features FROM rows, fit"""

MINMAX_SQL = f"""{_SCALED_ROWS_SQL},
fit AS (SELECT min(price) AS p, max(price) - min(price) AS ps, min(step) AS s, max(step) - min(step) AS ss, min(cum_minutes) AS c, max(cum_minutes) - min(cum_minutes) AS cs FROM rows WHERE train)
SELECT session_id, event_pos, [round((price - p) / ps, 3), round((step - s) / ss, 3), round((cum_minutes - c) / cs, 3)] AS features FROM rows, fit"""
