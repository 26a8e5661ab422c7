"""Jobs over the shop view log: session table, splits, item-pair graph and item similarities.

Every job takes ``(spark, base_dir)``, reads its tables from ``base_dir`` and returns a DataFrame.
Jobs that persist tables write under ``out_dir`` when one is given (or the session names
``sessionflow.output.dir``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.operators import baselines as B
from sessionflow.operators import interactions as I
from sessionflow.operators import pairs as P
from sessionflow.operators import sessions as S
from sessionflow.operators.ordering import global_row_number
from sessionflow.session import output_dir, scratch_path
from sessionflow.sources.sinks import write_table
from sessionflow.sources.tables import read_table

# Recency window of the pair graph and session table, in days.
PAIR_DAYS = 16


def _views(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.from_view_log(read_table(spark, base_dir, "view_log"))


def _out(spark: SparkSession, out_dir: str | None) -> str | None:
    return out_dir or output_dir(spark)


def _persisted(df: DataFrame, path: str) -> DataFrame:
    """Write and read back: the result is served from the committed table, lineage cut."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def prepare_view_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None, days: int = PAIR_DAYS, min_item: int = 5,
                          n: int = 10, list_size: int = 100, seed: int = 42) -> DataFrame:
    """Supervised session table of the view log (oldest-first histories, drawn candidate lists)."""
    table = S.supervised_sessions(_views(spark, base_dir), days, min_item, n, list_size, seed)
    out = _out(spark, out_dir)
    return _persisted(table, f"{out}/view_sessions") if out else table


def split_train_test_by_time(spark: SparkSession, base_dir: str, days_test: int = 7) -> DataFrame:
    """Deduplicated interactions labelled 'train' / 'test' by a time cut: the last days are test."""
    return I.time_split(I.dedup_earliest(_views(spark, base_dir)), days_test).select("SessionID", "ItemID", "Timestamp", "split")


def restrict_test_to_known_items(spark: SparkSession, base_dir: str, days_test: int = 7) -> DataFrame:
    """Test interactions new for their session whose item was seen in training."""
    return I.known_new_test_rows(split_train_test_by_time(spark, base_dir, days_test))


def compare_split_item_coverage(spark: SparkSession, base_dir: str, days_test: int = 7) -> DataFrame:
    """Items only in train, only in test, or in both, with their deduplicated rows."""
    return I.split_item_coverage(split_train_test_by_time(spark, base_dir, days_test))


def _incidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.dedup_earliest(_views(spark, base_dir)).select("SessionID", "ItemID")


def item_transition_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Co-session pair counts over the whole log and each item's transition shares."""
    return P.pair_shares(_incidence(spark, base_dir))


def top_co_viewed_items(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every item, the k items most often viewed in the same session."""
    incidence = _incidence(spark, base_dir)
    return P.top_neighbours(P.pair_counts(incidence), P.item_pair_totals(incidence), k)


def session_length_capped_pairs(spark: SparkSession, base_dir: str, max_len: int = 15) -> DataFrame:
    """Pair statistics over all sessions beside those over sessions of at most ``max_len`` items.

    Shows how far very long sessions, often bots, shape each pair: ``long_share`` of its sessions are longer.
    """
    incidence = _incidence(spark, base_dir)
    sized = incidence.join(incidence.groupBy("SessionID").agg((F.count(F.lit(1)) - 1).alias("others")), "SessionID")
    capped = F.sum(F.when(F.col("others") < max_len, F.col("others")).otherwise(0))
    totals = sized.groupBy(F.col("ItemID").alias("item_a")).agg(F.sum("others").alias("total_ocr"), capped.alias("capped_ocr")).where("total_ocr > 0")
    both = P.pair_shares(incidence, totals, {"capped_ocr_dupla": F.col("length") <= max_len})
    return both.select(
        "item_a", "item_b", "total_ocr_dupla", "total_ocr", "prob", "capped_ocr_dupla", "capped_ocr",
        F.when(F.col("capped_ocr") > 0, F.col("capped_ocr_dupla") / F.col("capped_ocr")).alias("capped_prob"),
        (1 - F.col("capped_ocr_dupla") / F.col("total_ocr_dupla")).alias("long_share"),
    )


def _window_counts(spark: SparkSession, base_dir: str, days: int = PAIR_DAYS) -> DataFrame:
    sessions = P.prepared_sessions(_views(spark, base_dir), days)
    return P.pair_counts(sessions.select("SessionID", "ItemID"))


def item_neighbour_sets(spark: SparkSession, base_dir: str, min_support: int = 1, days: int = PAIR_DAYS) -> DataFrame:
    """Positive sets of pair models: items co-viewed with each item within the recency window."""
    return P.neighbour_sets(_window_counts(spark, base_dir, days), min_support)


def item_khop_neighbourhood(spark: SparkSession, base_dir: str, depth: int = 1, min_support: int = 1, days: int = PAIR_DAYS) -> DataFrame:
    """Extended positive sets: items reachable within depth + 1 co-session hops."""
    return P.khop_reachable(_window_counts(spark, base_dir, days), depth, min_support)


def build_item_pair_graph(spark: SparkSession, base_dir: str, out_dir: str | None = None, min_count: int = 3, max_rel: int = 3,
                          max_pos_a: int = 15, days: int = PAIR_DAYS) -> DataFrame:
    """Filtered positioned pair table, the training input of pair models.

    When writing, also writes the item index (distinct item_a), the session index (distinct
    session_id) and the per-item positive sets.
    """
    sessions = P.prepared_sessions(_views(spark, base_dir), days)
    graph = P.pair_graph(sessions, min_count, max_rel, max_pos_a)
    out = _out(spark, out_dir)
    if not out:
        return graph
    graph = _persisted(graph, f"{out}/pair_graph")
    items = global_row_number(graph.select("item_a").distinct(), ["item_a"], "item_idx")
    write_table(items, f"{out}/pair_item_index")
    sess = global_row_number(graph.select("session_id").distinct(), ["session_id"], "session_idx")
    write_table(sess, f"{out}/pair_session_index")
    write_table(P.neighbour_sets(P.pair_counts(sessions.select("SessionID", "ItemID"))), f"{out}/pair_positive_sets")
    return graph


def item_cosine_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item-item cosine over session incidence (shared sessions / sqrt(sessions(a) * sessions(b)))."""
    return cosine_from_incidence(_incidence(spark, base_dir))


def cosine_from_incidence(incidence: DataFrame) -> DataFrame:
    per_item = incidence.groupBy(F.col("ItemID").alias("item_a")).agg(F.count(F.lit(1)).alias("n"))
    return P.pair_counts(incidence, per_item).select(
        "item_a", "item_b", F.col("total_ocr_dupla").alias("shared_sessions"), (F.col("total_ocr_dupla") / F.sqrt(F.col("n") * F.col("n_b"))).alias("cosine")
    )


def history_cooccurrence_scores(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Item-pair scores over the histories of the session table: in how many of them both items occur.

    A row's history holds the first ``n`` items of its session at most, so two of these are together in the history of
    every row after the second.  Items that only ever open a session are no targets and have no scores.
    """
    cleaned = _persisted(S.clean_interactions(_views(spark, base_dir), PAIR_DAYS, 5, 2), scratch_path(spark, "cleaned"))
    rows_after = F.when(F.col("second") <= n, F.col("length") - F.col("second")).otherwise(0)
    scores = B.pairs_by_documents(cleaned, n, rows_after).where("item_a != 0 and item_b != 0")
    place = F.row_number().over(Window.partitionBy("SessionID").orderBy("Timestamp", "ItemID"))
    targets = cleaned.select("ItemID", place.alias("place")).where("place > 1").select("ItemID").distinct()
    for item in ("item_a", "item_b"):
        scores = scores.join(targets.withColumnRenamed("ItemID", item), item, "left_semi")
    return scores.select("item_a", "item_b", "score")


def session_index_by_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense session indexes in order of first appearance (first_seen, session_id)."""
    first = _views(spark, base_dir).groupBy(F.col("SessionID").alias("session_id")).agg(F.min("Timestamp").alias("first_seen"))
    return global_row_number(first, ["first_seen", "session_id"], "session_idx").select("session_id", "first_seen", "session_idx")


def assign_session_folds(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Cross-validation fold of every session: session_id mod k, so a session never spans folds."""
    return (
        read_table(spark, base_dir, "view_log")
        .select("session_id")
        .distinct()
        .select("session_id", F.pmod(F.col("session_id"), F.lit(k)).cast("int").alias("fold"))
    )


def sample_sessions_fraction(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """All rows of a reproducible random fraction of sessions (decided by hash of session and seed)."""
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(F.col("session_id"), F.lit(seed)), F.lit(buckets)) / F.lit(float(buckets))
    return read_table(spark, base_dir, "view_log").filter(u < F.lit(fraction))


def approx_distinct_sessions_per_item(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sessions per item (one partial sketch per item and task)."""
    return (
        read_table(spark, base_dir, "view_log")
        .groupBy("item_id")
        .agg(F.approx_count_distinct("session_id", rsd).cast("long").alias("sessions_est"))
    )


def approx_session_length_quantiles(spark: SparkSession, base_dir: str, qs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99),
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of session length (distinct items per session), rank error 1 / accuracy."""
    lengths = I.dedup_earliest(_views(spark, base_dir)).groupBy("SessionID").agg(F.count(F.lit(1)).alias("len"))
    values = lengths.agg(F.percentile_approx("len", list(qs), accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), F.col("value").cast("long").alias("value")
    )


def profile_table_columns(spark: SparkSession, base_dir: str, table: str = "view_log") -> DataFrame:
    """Per column: rows, nulls, distinct non-null values, min / max as text, mean and sample stddev if numeric."""
    df = read_table(spark, base_dir, table)
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("long", "integer", "double", "float", "short", "decimal")}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs += [
            F.count(c).alias(f"{c}__nn"),
            # found in a pass of its own, so that no task holds the values of all columns at once
            df.select(c).distinct().agg(F.count(c)).scalar().alias(f"{c}__d"),
            F.min(c).cast("string").alias(f"{c}__min"),
            F.max(c).cast("string").alias(f"{c}__max"),
            (F.avg(c) if c in numeric else F.lit(None).cast("double")).alias(f"{c}__mean"),
            (F.stddev_samp(c) if c in numeric else F.lit(None).cast("double")).alias(f"{c}__sd"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nn").alias("nn"),
            F.col(f"{c}__d").alias("distinct"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__mean").cast("double").alias("mean"),
            F.col(f"{c}__sd").cast("double").alias("stddev"),
        )
        for c in df.columns
    ]
    return one.select("_rows", F.explode(F.array(*structs)).alias("s")).select(
        F.col("s.column_name").alias("column_name"),
        F.col("_rows").cast("long").alias("rows"),
        (F.col("_rows") - F.col("s.nn")).cast("long").alias("nulls"),
        F.col("s.distinct").cast("long").alias("distinct"),
        F.col("s.min_value").alias("min_value"),
        F.col("s.max_value").alias("max_value"),
        F.col("s.mean").alias("mean"),
        F.col("s.stddev").alias("stddev"),
    )


def session_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated view sessions with 1-based positions by (Timestamp, ItemID)."""
    w = Window.partitionBy("SessionID").orderBy("Timestamp", "ItemID")
    return I.dedup_earliest(_views(spark, base_dir)).withColumn("pos", F.row_number().over(w))


# Reference SQL (DuckDB dialect, tables registered under their names) stating what some jobs return.

_INTERACTIONS_SQL = """inter AS (
  SELECT session_id AS SessionID, item_id AS ItemID, min(eventdate::TIMESTAMP + to_milliseconds(timeframe)) AS Timestamp
  FROM view_log GROUP BY 1, 2)"""

TIME_SPLIT_SQL = f"""WITH {_INTERACTIONS_SQL}
SELECT SessionID, ItemID, Timestamp,
       CASE WHEN Timestamp >= (SELECT max(Timestamp) FROM inter) - INTERVAL 7 DAY THEN 'test' ELSE 'train' END AS split
FROM inter"""

KNOWN_NEW_TEST_ROWS_SQL = f"""WITH s AS ({TIME_SPLIT_SQL})
SELECT t.SessionID, t.ItemID, t.Timestamp FROM s t
WHERE t.split = 'test'
  AND t.ItemID IN (SELECT ItemID FROM s WHERE split = 'train')
  AND NOT EXISTS (SELECT 1 FROM s r WHERE r.split = 'train' AND r.SessionID = t.SessionID AND r.ItemID = t.ItemID)"""

SPLIT_ITEM_COVERAGE_SQL = f"""WITH s AS ({TIME_SPLIT_SQL}),
per AS (SELECT ItemID, sum(CASE WHEN split='train' THEN 1 ELSE 0 END) AS ntr, sum(CASE WHEN split='test' THEN 1 ELSE 0 END) AS nte FROM s GROUP BY 1),
sided AS (SELECT CASE WHEN nte = 0 THEN 'train_only' WHEN ntr = 0 THEN 'test_only' ELSE 'both' END AS side, ntr + nte AS n FROM per),
sides AS (SELECT * FROM (VALUES ('train_only'), ('test_only'), ('both')) v(side))
SELECT sides.side, count(sided.side)::BIGINT AS items, coalesce(sum(sided.n), 0)::BIGINT AS rows
FROM sides LEFT JOIN sided USING (side) GROUP BY 1"""

TRANSITION_PROBABILITIES_SQL = f"""WITH {_INTERACTIONS_SQL},
pairs AS (SELECT a.ItemID AS item_a, b.ItemID AS item_b, count(*) AS total_ocr_dupla
          FROM inter a JOIN inter b ON a.SessionID = b.SessionID AND a.ItemID <> b.ItemID GROUP BY 1, 2),
tot AS (SELECT item_a, sum(total_ocr_dupla) AS total_ocr FROM pairs GROUP BY 1)
SELECT p.item_a, p.item_b, p.total_ocr_dupla::BIGINT AS total_ocr_dupla, t.total_ocr::BIGINT AS total_ocr,
       p.total_ocr_dupla / t.total_ocr AS prob
FROM pairs p JOIN tot t USING (item_a)"""

LENGTH_CAPPED_PAIRS_SQL = f"""WITH {_INTERACTIONS_SQL},
sized AS (SELECT SessionID, ItemID, count(*) OVER (PARTITION BY SessionID) <= 15 AS short FROM inter),
pairs AS (SELECT a.ItemID AS item_a, b.ItemID AS item_b, count(*) AS n, count(*) FILTER (a.short) AS capped
          FROM sized a JOIN sized b ON a.SessionID = b.SessionID AND a.ItemID <> b.ItemID GROUP BY 1, 2),
sums AS (SELECT *, sum(n) OVER (PARTITION BY item_a) AS total, sum(capped) OVER (PARTITION BY item_a) AS capped_total FROM pairs)
SELECT item_a, item_b, n AS total_ocr_dupla, total::BIGINT AS total_ocr, n / total AS prob, capped AS capped_ocr_dupla,
       capped_total::BIGINT AS capped_ocr, CASE WHEN capped_total > 0 THEN capped / capped_total END AS capped_prob, 1 - capped / n AS long_share
FROM sums"""

TOP_CO_VIEWED_SQL = f"""WITH tp AS ({TRANSITION_PROBABILITIES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY item_a ORDER BY total_ocr_dupla DESC, item_b) AS rank FROM tp)
SELECT item_a, rank::INTEGER AS rank, item_b, total_ocr_dupla, prob FROM r WHERE rank <= 10"""

_WINDOW_SESSIONS_SQL = f"""{_INTERACTIONS_SQL},
recent AS (SELECT * FROM inter WHERE Timestamp >= (SELECT max(Timestamp) FROM inter) - INTERVAL 16 DAY),
sess AS (SELECT * FROM recent WHERE SessionID IN (SELECT SessionID FROM recent GROUP BY 1 HAVING count(*) >= 2))"""

NEIGHBOUR_SETS_SQL = f"""WITH {_WINDOW_SESSIONS_SQL},
pairs AS (SELECT DISTINCT a.ItemID AS item, b.ItemID AS nb FROM sess a JOIN sess b ON a.SessionID = b.SessionID AND a.ItemID <> b.ItemID)
SELECT item, list_sort(list(nb)) AS neighbours, count(*)::INTEGER AS n_neighbours FROM pairs GROUP BY 1"""

KHOP_DEPTH1_SQL = f"""WITH {_WINDOW_SESSIONS_SQL},
e AS (SELECT DISTINCT a.ItemID AS src, b.ItemID AS dst FROM sess a JOIN sess b ON a.SessionID = b.SessionID AND a.ItemID <> b.ItemID),
r AS (SELECT src AS item, dst AS other FROM e UNION SELECT e1.src, e2.dst FROM e e1 JOIN e e2 ON e1.dst = e2.src)
SELECT item, list_sort(list(other)) AS reachable, count(*)::INTEGER AS n_reachable FROM r GROUP BY 1"""

PAIR_GRAPH_SQL = f"""WITH {_WINDOW_SESSIONS_SQL},
pos AS (SELECT *, row_number() OVER (PARTITION BY SessionID ORDER BY Timestamp, ItemID) AS pos,
               max(Timestamp) OVER (PARTITION BY SessionID) AS session_time FROM sess),
pr AS (SELECT a.SessionID, a.session_time, a.ItemID AS item_a, b.ItemID AS item_b, a.pos AS pos_a, abs(a.pos - b.pos) AS relative_pos
       FROM pos a JOIN pos b ON a.SessionID = b.SessionID AND a.pos <> b.pos),
d AS (SELECT item_a, item_b, count(*) AS dupla FROM pr GROUP BY 1, 2),
t AS (SELECT item_a, count(*) AS total FROM pr GROUP BY 1),
k AS (SELECT pr.*, d.dupla, t.total FROM pr JOIN d USING (item_a, item_b) JOIN t USING (item_a)
      WHERE d.dupla >= 3 AND relative_pos <= 3 AND pos_a <= 15),
f AS (SELECT *, row_number() OVER (PARTITION BY item_a, item_b, relative_pos ORDER BY session_time, SessionID) AS rn FROM k)
SELECT item_a, item_b, relative_pos::INTEGER AS relative_pos, SessionID AS session_id, session_time,
       total::BIGINT AS total_ocr, dupla::BIGINT AS total_ocr_dupla, dupla / total AS prob
FROM f WHERE rn = 1"""

ITEM_COSINE_SQL = f"""WITH {_INTERACTIONS_SQL},
n AS (SELECT ItemID, count(*) AS n FROM inter GROUP BY 1),
sh AS (SELECT a.ItemID AS item_a, b.ItemID AS item_b, count(*) AS shared_sessions
       FROM inter a JOIN inter b ON a.SessionID = b.SessionID AND a.ItemID <> b.ItemID GROUP BY 1, 2)
SELECT item_a, item_b, shared_sessions::BIGINT AS shared_sessions, shared_sessions / sqrt(na.n * nb.n) AS cosine
FROM sh JOIN n na ON na.ItemID = item_a JOIN n nb ON nb.ItemID = item_b"""

SESSION_INDEX_SQL = """WITH f AS (SELECT session_id, min(eventdate::TIMESTAMP + to_milliseconds(timeframe)) AS first_seen FROM view_log GROUP BY 1)
SELECT session_id, first_seen, row_number() OVER (ORDER BY first_seen, session_id)::BIGINT AS session_idx FROM f"""

SESSION_FOLDS_SQL = """SELECT DISTINCT session_id, (((session_id % 5) + 5) % 5)::INTEGER AS fold FROM view_log"""


def _split(spark: SparkSession, base_dir: str, days_test: int) -> DataFrame:
    return I.time_split(I.dedup_earliest(_views(spark, base_dir)), days_test)


def rank_cooccurrence(spark: SparkSession, base_dir: str, days_test: int = 7, window: int = 10, size: int = 100) -> DataFrame:
    """Co-occurrence baseline: neighbours of the session's previous item in training history documents."""
    split = _persisted(_split(spark, base_dir, days_test), scratch_path(spark, "split"))
    return B.recommend(B.answered_test_rows(split), B.history_documents_cooccurrence(split, window), B.popular_train_items(split, size), size)


def rank_item_knn(spark: SparkSession, base_dir: str, days_test: int = 7, size: int = 100) -> DataFrame:
    """Item-kNN baseline: items most similar by train-session cosine to the session's previous item."""
    split = _persisted(_split(spark, base_dir, days_test), scratch_path(spark, "split"))
    return B.recommend(B.answered_test_rows(split), B.train_session_cosine(split), B.popular_train_items(split, size), size)


def baseline_quality(split: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """MRR@10, nDCG@10 and hit@20 of popularity, co-occurrence and item-kNN, learned from ``split``'s train rows."""
    popular = B.popular_train_items(split, size)
    pop = rows.select("SessionID", "ItemID", "last", popular.alias("items"))
    co = B.recommend(rows, B.history_documents_cooccurrence(split), popular, size)
    knn = B.recommend(rows, B.train_session_cosine(split), popular, size)
    return B.rank_quality(pop, "most_popular").unionByName(B.rank_quality(co, "cooccurrence")).unionByName(B.rank_quality(knn, "item_knn"))


def holdout_evaluate_baselines(spark: SparkSession, base_dir: str, days_test: int = 7, size: int = 100) -> DataFrame:
    """Popularity, co-occurrence and item-kNN ranked on the same held-out rows, with MRR@10, nDCG@10, hit@20."""
    split = _persisted(_split(spark, base_dir, days_test), scratch_path(spark, "split"))
    return baseline_quality(split, B.answered_test_rows(split), size)


def training_window_study(spark: SparkSession, base_dir: str, windows: tuple[int, ...] = (8, 16, 30), size: int = 100) -> DataFrame:
    """How many days of views to train on: data kept and baseline quality for each window, on the same last day."""
    split = _persisted(_split(spark, base_dir, 1), scratch_path(spark, "split"))
    rows = _persisted(B.answered_test_rows(split), scratch_path(spark, "answered"))
    recent, studies = split, {}
    for days in sorted(windows, reverse=True):
        # the baselines read a window many times, so it is stored; it lies within the longer one before it
        recent = _persisted(I.recency_filter(recent, days), scratch_path(spark, "window"))
        train = recent.where("split = 'train'")
        kept = train.agg(F.count(F.lit(1)).alias("train_rows"), F.count_distinct("SessionID").alias("train_sessions"), F.count_distinct("ItemID").alias("train_items"))
        known = rows.join(train.select("ItemID", F.lit(1.0).alias("known")).distinct(), "ItemID", "left").agg(F.avg(F.coalesce("known", F.lit(0.0))).alias("known_share"))
        data = [frame.select(F.lit(days).alias("days"), "*") for frame in (kept, known, baseline_quality(train, rows, size))]
        study = data[2].join(data[0], "days").join(data[1], "days").select(
            "days", "model", "train_rows", "train_sessions", "train_items", "count", "known_share", "mrr_at_10", "ndcg_at_10", "hit_at_20"
        )
        # finished here, as one plan of all windows would take much of the driver's memory
        studies[days] = _persisted(study, scratch_path(spark, "study"))
    return reduce(DataFrame.unionByName, [studies[days] for days in windows])


# The session table without its randomly drawn candidate lists (which no SQL can restate).
VIEW_SESSIONS_WITHOUT_CANDIDATES_SQL = f"""WITH {_INTERACTIONS_SQL},
recent AS (SELECT * FROM inter WHERE Timestamp >= (SELECT max(Timestamp) FROM inter) - INTERVAL 16 DAY),
kept AS (SELECT * FROM recent
         WHERE ItemID IN (SELECT ItemID FROM recent GROUP BY 1 HAVING count(*) >= 5)
           AND SessionID IN (SELECT SessionID FROM recent GROUP BY 1 HAVING count(*) >= 2)),
o AS (SELECT *, row_number() OVER (PARTITION BY SessionID ORDER BY Timestamp, ItemID) AS step,
             list(ItemID) OVER (PARTITION BY SessionID ORDER BY Timestamp, ItemID
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM kept)
SELECT SessionID, ItemID, Timestamp,
       list_resize(list_reverse(earlier[1:10]), 10, 0) AS ItemIDHistory, 1 AS visit
FROM o WHERE step >= 2"""
