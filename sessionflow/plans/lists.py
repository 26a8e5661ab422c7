"""Jobs over models' ranked lists: evaluation, domain re-rank, coverage, diversity, fusion, routing,
re-ranking of pooled candidates and submission export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.arrays import dot, norm, right_pad
from sessionflow.functions import metrics as MT
from sessionflow.operators import fusion as FU
from sessionflow.operators import ranking as R
from sessionflow.operators.events import explode_sessions, timed
from sessionflow.operators.ordering import global_row_number
from sessionflow.session import checkpoint_dir, output_dir
from sessionflow.sources.sinks import write_json_reports, write_lines, write_table
from sessionflow.sources.tables import read_table

# Model order used to break ties between equally good lists (earlier wins).
MODEL_ORDER = ("most_popular", "cooccurrence", "item_knn", "mean_dot", "gru_session")
# Best graded nDCG at or below which a line is routed to the popularity list.
ROUTER_FLOOR = 0.1
# Share limit and submission size of the domain re-rank.
RERANK_LIMIT = 0.4
SUBMISSION_SIZE = 10


def _lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rank_lists")


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "item_meta")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "session_logs")


def _out(spark: SparkSession, out_dir: str | None) -> str | None:
    return out_dir or output_dir(spark)


def _metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.list_metrics(R.evaluated_lists(_lists(spark, base_dir), _lines(spark, base_dir), _items(spark, base_dir)))


def list_relevance_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per evaluated list: relevance and grade vectors and the main ranking metrics."""
    return _metrics(spark, base_dir).select(
        "list_id", "model", F.col("relevance").cast("array<int>").alias("relevance"), F.col("grades").cast("array<int>").alias("grades"),
        "ap", "mrr_at_10", "ndcg_at_10", "ndcg_ml",
    )


def evaluate_rank_lists(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean ranking metrics per model; when writing, also the per-row metric table and one JSON report per model."""
    metrics = _metrics(spark, base_dir)
    out = _out(spark, out_dir)
    if out:
        write_table(metrics, f"{out}/list_metrics")
        metrics = spark.read.parquet(f"{out}/list_metrics")
    report = R.model_report(metrics)
    if out:
        write_json_reports(report, f"{out}/model_reports", "model")
    return report


def _shares(spark: SparkSession, base_dir: str) -> DataFrame:
    lists = _lists(spark, base_dir).filter(F.col("items").isNotNull())
    d = R.with_domains(lists, _items(spark, base_dir))
    return d.withColumn("_s", R.domain_share("items", "domains"))


def list_domain_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each list's dominant domain, its count and its share of the list length."""
    return _shares(spark, base_dir).select("list_id", F.col("_s.domain_mode").alias("domain_mode"), F.col("_s.mode_count").alias("mode_count"),
                                           F.col("_s.share").alias("share"))


def rerank_lists(shared: DataFrame, limit: float, size: int | None) -> DataFrame:
    moved = R.rerank_by_domain("items", "domains", F.col("_s.domain_mode"), F.col("_s.share"), limit)
    kept = shared.withColumn("_moved", moved if size is None else F.slice(moved, 1, size))
    return kept.withColumns({"items": F.col("_moved.i"), "domains": F.col("_moved.d"), "reranked": F.col("_s.share") >= F.lit(limit)})


def domain_rerank_lists(spark: SparkSession, base_dir: str, out_dir: str | None = None, limit: float = RERANK_LIMIT,
                        size: int = SUBMISSION_SIZE) -> DataFrame:
    """Dominant-domain items first when the domain's share reaches ``limit``, then cut to ``size``."""
    out_df = rerank_lists(_shares(spark, base_dir), limit, size).select("list_id", "session_line", "model", "items", "reranked")
    out = _out(spark, out_dir)
    if out:
        write_table(out_df, f"{out}/reranked_lists")
        return spark.read.parquet(f"{out}/reranked_lists")
    return out_df


def rerank_limit_sweep(spark: SparkSession, base_dir: str, steps: int = 10) -> DataFrame:
    """Mean graded nDCG per model after domain re-ranking at limits 0.0, 0.1, ..., 1.0."""
    ev = R.evaluated_lists(_lists(spark, base_dir), _lines(spark, base_dir), _items(spark, base_dir))
    ev = ev.withColumn("_s", R.domain_share("items", "domains"))
    limits = F.array(*[F.lit(round(i / steps, 10)) for i in range(steps + 1)])
    swept = ev.withColumn("percent_limit", F.explode(limits))
    z = F.arrays_zip(F.col("items").alias("i"), F.col("domains").alias("d"))
    mode = F.col("_s.domain_mode")
    first = F.filter(z, lambda e: F.coalesce(e["d"] == mode, F.lit(False)))
    rest = F.filter(z, lambda e: ~F.coalesce(e["d"] == mode, F.lit(False)))
    moved = F.when(F.col("_s.share") >= F.col("percent_limit"), F.concat(first, rest)).otherwise(z)
    reranked = swept.withColumn("items", F.transform(moved, lambda e: e["i"])).withColumn("domains", F.transform(moved, lambda e: e["d"]))
    scored = reranked.withColumn("ndcg_ml", MT.graded_ndcg(MT.grades("items", "domains", "target", "target_domain")))
    return scored.groupBy("model", "percent_limit").agg(F.count(F.lit(1)).cast("long").alias("count"), F.avg("ndcg_ml").alias("ndcg_ml"))


def catalogue_coverage_at_k(spark: SparkSession, base_dir: str, ks: tuple[int, ...] = (5, 20)) -> DataFrame:
    """Share of catalogue items each model recommends within its first k positions."""
    lists = _lists(spark, base_dir).filter(F.col("items").isNotNull())
    catalogue = _items(spark, base_dir).select(F.col("item_id").alias("item"))
    n_items = catalogue.select(F.count(F.lit(1))).scalar()
    per_k = lists.select("model", "items", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))
    hits = (
        per_k.select("model", "k", F.explode(F.slice("items", 1, F.col("k"))).alias("item"))
        .join(catalogue, "item", "left_semi")
        .distinct()
        .groupBy("model", "k")
        .agg(F.count(F.lit(1)).alias("covered_items"))
    )
    combos = per_k.select("model", "k").distinct()
    return combos.join(hits, ["model", "k"], "left").select(
        "model",
        F.col("k").cast("int").alias("k"),
        F.coalesce("covered_items", F.lit(0)).cast("long").alias("covered_items"),
        (F.coalesce("covered_items", F.lit(0)) / n_items).alias("coverage"),
    )


def list_personalisation(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """1 - mean pairwise overlap of top-k item sets between a model's lists.

    Exact without forming pairs: the summed overlap over all list pairs equals, per item, the
    number of list pairs sharing it, c * (c - 1) / 2 for an item on c lists.
    """
    lists = _lists(spark, base_dir).filter(F.col("items").isNotNull())
    sets = lists.select("model", "list_id", F.array_distinct(F.filter(F.slice("items", 1, k), lambda x: x.isNotNull() & (x != 0))).alias("s"))
    n = sets.groupBy("model").agg(F.count(F.lit(1)).alias("lists"))
    per_item = sets.select("model", F.explode("s").alias("item")).groupBy("model", "item").agg(F.count(F.lit(1)).alias("c"))
    shared = per_item.groupBy("model").agg(F.sum(F.col("c") * (F.col("c") - 1) / 2).alias("pairs_shared"))
    j = n.join(shared, "model", "left")
    pairs = F.col("lists") * (F.col("lists") - 1) / 2
    return j.select(
        "model",
        F.col("lists").cast("long").alias("lists"),
        F.when(F.col("lists") < 2, F.lit(None).cast("double")).otherwise(
            F.lit(1.0) - F.coalesce("pairs_shared", F.lit(0.0)) / pairs / F.lit(float(k))
        ).alias("personalisation"),
    )


def ensemble_rank_lists(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One fused list per line and voting rule (Borda, Dowdall, average rank); when writing, one file per rule."""
    fused = FU.fuse(_lists(spark, base_dir))
    out = _out(spark, out_dir)
    if out:
        write_table(fused, f"{out}/fused_lists", partition_by=["method"])
        fused = spark.read.parquet(f"{out}/fused_lists").select("session_line", "method", "items")
    return fused


def instant_runoff_fusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """One list per line by instant run-off voting over the models' lists."""
    return FU.instant_runoff(_lists(spark, base_dir))


def submission(fused: DataFrame, items: DataFrame, limit: float, size: int) -> DataFrame:
    """Fused lists with the dominant domain's items first, cut to ``size`` or padded with 0.

    Domains are looked up in the catalogue unless the lists have them already, and then stay beside the items.
    """
    known = fused if "domains" in fused.columns else R.with_domains(fused, items)
    moved = rerank_lists(known.withColumn("_s", R.domain_share("items", "domains")), limit, size)
    answers = [right_pad(F.coalesce("items", F.array().cast("array<bigint>")), size, F.lit(0).cast("long")).alias("items")]
    if "domains" in fused.columns:
        # the catalogue may hold an item 0
        padding = items.where("item_id = 0").agg(F.max("domain_id")).scalar()
        answers.append(right_pad(F.coalesce("domains", F.array().cast("array<string>")), size, padding).alias("domains"))
    return moved.select(*[c for c in fused.columns if c not in ("items", "domains")], *answers)


def export_submission_lists(spark: SparkSession, base_dir: str, out_dir: str | None = None, limit: float = RERANK_LIMIT,
                            size: int = SUBMISSION_SIZE) -> DataFrame:
    """Borda-fused, domain re-ranked lists padded with 0 to ``size``; when writing, the positional text file.

    The text is written from a range-partitioned sort by session_line: its part files, taken in name
    order, are the ordered file, and no single task writes all lines.
    """
    borda = FU.fuse(_lists(spark, base_dir)).filter(F.col("method") == "borda").select("session_line", "items")
    sub = submission(borda, _items(spark, base_dir), limit, size)
    out = _out(spark, out_dir)
    if out:
        lines = sub.orderBy("session_line").select(F.array_join(F.transform("items", lambda x: x.cast("string")), ",").alias("line"))
        write_lines(lines, f"{out}/submission", "line")
    return sub


def remap_item_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """List elements translated to 1-based vector-row indexes in ascending id order; 0 for unknown ids."""
    index = global_row_number(read_table(spark, base_dir, "item_vectors").select(F.col("item_id").alias("item")), ["item"], "row_idx")
    elems = _lists(spark, base_dir).select("list_id", F.posexplode("items").alias("_p", "item")).withColumn("pos", (F.col("_p") + 1).cast("int"))
    return elems.join(index, "item", "left").select("list_id", "pos", "item", F.coalesce("row_idx", F.lit(0)).cast("long").alias("row_idx"))


def pick_hardest_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per list: the wrongly recommended item with the highest cosine to the bought item's vector."""
    vecs = read_table(spark, base_dir, "item_vectors").filter(F.col("vector").isNotNull())
    lines = _lines(spark, base_dir).filter(F.col("item_bought").isNotNull()).select(F.col("line_no").alias("session_line"), F.col("item_bought").alias("anchor"))
    anchors = lines.join(vecs.select(F.col("item_id").alias("anchor"), F.col("vector").alias("av")), "anchor").filter(norm("av") > 0)
    cands = (
        _lists(spark, base_dir)
        .select("list_id", "session_line", F.explode(F.array_distinct("items")).alias("item"))
        .join(anchors, "session_line")
        .filter((F.col("item") != F.col("anchor")) & (F.col("item") != 0))
        .join(vecs.select(F.col("item_id").alias("item"), F.col("vector").alias("cv")), "item")
        .filter((F.size("cv") == F.size("av")) & (norm("cv") > 0))
        .withColumn("cosine", dot("cv", "av") / (norm("cv") * norm("av")))
    )
    best = cands.groupBy("list_id", "anchor").agg(F.max(F.struct("cosine", (-F.col("item")).alias("neg"))).alias("b"))
    return best.select("list_id", "anchor", (-F.col("b.neg")).alias("hardest"), F.col("b.cosine").alias("cosine"))


def route_lists_by_rule(spark: SparkSession, base_dir: str, model: str = "gru_session", short: int = 2) -> DataFrame:
    """Popularity list for histories of at most ``short`` events, otherwise ``model``'s list."""
    lists = _lists(spark, base_dir)
    lines = _lines(spark, base_dir).select(F.col("line_no").alias("session_line"), F.size("user_history").cast("int").alias("step"))
    with_list = lines.join(lists.select("session_line").distinct(), "session_line", "left_semi")
    routed = with_list.withColumn("chosen", F.when(F.col("step") <= short, F.lit("most_popular")).otherwise(F.lit(model)))
    chosen_lists = lists.select("session_line", F.col("model").alias("chosen"), "items")
    return routed.join(chosen_lists, ["session_line", "chosen"], "left").select("session_line", "step", "chosen", "items")


def label_best_model_per_line(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Best model per evaluated line by graded nDCG (popularity when nothing beats the floor); when
    writing, also the label counts."""
    m = _metrics(spark, base_dir)
    order = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in MODEL_ORDER]), F.col("model")), F.lit(len(MODEL_ORDER) + 1))
    best = m.groupBy("session_line").agg(F.max(F.struct("ndcg_ml", (-order).alias("o"), "model")).alias("b"))
    labels = best.select(
        "session_line",
        F.when(F.col("b.ndcg_ml") <= ROUTER_FLOOR, F.lit("most_popular")).otherwise(F.col("b.model")).alias("label"),
        F.col("b.ndcg_ml").alias("best_ndcg"),
    )
    out = _out(spark, out_dir)
    if out:
        write_table(labels, f"{out}/router_labels")
        labels = spark.read.parquet(f"{out}/router_labels")
        write_table(labels.groupBy("label").count(), f"{out}/router_label_counts")
    return labels


def _candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        _lists(spark, base_dir)
        .filter(F.col("items").isNotNull())
        .select("session_line", F.explode("items").alias("item"))
        .filter(F.col("item").isNotNull() & (F.col("item") != 0))
        .distinct()
    )


def rank_random(spark: SparkSession, base_dir: str, seed: int = 13) -> DataFrame:
    """The line's pooled candidates in a seeded random order."""
    c = _candidates(spark, base_dir).withColumn("_h", F.xxhash64("session_line", "item", F.lit(seed)))
    return c.groupBy("session_line").agg(F.array_sort(F.collect_list(F.struct("_h", "item"))).alias("_s")).select(
        "session_line", F.transform("_s", lambda s: s["item"]).alias("items")
    )


def rank_mean_embedding(spark: SparkSession, base_dir: str, cut: int = 100) -> DataFrame:
    """Pooled candidates ordered by the mean dot product of their vector with the line's viewed items' vectors.

    mean_h dot(c, h) = dot(c, mean_h h): the mean history vector is built per line and dimension
    (a grouped sum), then one dot product per candidate.
    """
    vecs = read_table(spark, base_dir, "item_vectors").filter(F.col("vector").isNotNull())
    views = timed(explode_sessions(_lines(spark, base_dir))).filter("is_view")
    hist = views.select(F.col("session_id").alias("session_line"), "item").join(vecs.select(F.col("item_id").alias("item"), "vector"), "item")
    n_hist = hist.groupBy("session_line").agg(F.count(F.lit(1)).alias("_n"))
    dims = hist.select("session_line", F.posexplode("vector").alias("d", "x")).groupBy("session_line", "d").agg(F.sum("x").alias("s"))
    mean_vec = (
        dims.join(n_hist, "session_line")
        .groupBy("session_line")
        .agg(F.array_sort(F.collect_list(F.struct("d", (F.col("s") / F.col("_n")).alias("m")))).alias("_m"))
        .select("session_line", F.transform("_m", lambda s: s["m"]).alias("mean_vec"))
    )
    cands = _candidates(spark, base_dir).join(vecs.select(F.col("item_id").alias("item"), F.col("vector").alias("cv")), "item", "left")
    scored = cands.join(mean_vec, "session_line", "left").withColumn(
        "score", F.when(F.col("cv").isNull() | F.col("mean_vec").isNull(), F.lit(0.0)).otherwise(dot("cv", "mean_vec"))
    )
    return scored.groupBy("session_line").agg(
        F.array_sort(F.collect_list(F.struct((-F.round("score", 9)).alias("k"), "item"))).alias("_s"), F.max("score").alias("top_score")
    ).select("session_line", F.slice(F.transform("_s", lambda s: s["item"]), 1, cut).alias("items"), "top_score")


def router_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per history line: counts and shares of its events, the numeric inputs of the model router."""
    from sessionflow.plans.marketplace import history_mode_features

    lines = _lines(spark, base_dir).select(F.col("line_no").alias("session_line"), F.size("user_history").cast("double").alias("n_events"))
    modes = history_mode_features(spark, base_dir).withColumnRenamed("session_id", "session_line")
    return lines.join(modes, "session_line", "left").select(
        "session_line",
        "n_events",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("mode_count", "n_new", "n_used", "new_share", "view_share")],
    )


def train_router_forest(spark: SparkSession, base_dir: str, trees: int = 30, depth: int = 6, seed: int = 21,
                        test_share: float = 0.2) -> DataFrame:
    """Random forest that predicts, per line, which model's list to serve.

    Labels: best model per evaluated line; features: history counts and shares.  Classes are
    balanced by inverse-frequency row weights; a hash-chosen share of lines is held out.  Output:
    every labelled line with its set, label, predicted model and the predicted class probability.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    labels = label_best_model_per_line(spark, base_dir)
    data = labels.join(router_features(spark, base_dir), "session_line")
    u = F.pmod(F.xxhash64("session_line", F.lit(seed)), F.lit(1000)) / F.lit(1000.0)
    checkpoint_dir(spark)
    # the forest reads its rows once for each level
    data = data.withColumn("set", F.when(u < test_share, F.lit("test")).otherwise(F.lit("train"))).checkpoint()
    counts = data.filter(F.col("set") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    n_classes = counts.select(F.count(F.lit(1))).scalar()
    total = counts.select(F.sum("_n")).scalar()
    weighted = data.join(counts, "label", "left").withColumn("weight", F.coalesce(total / (n_classes * F.col("_n")), F.lit(1.0)))
    feats = ["n_events", "mode_count", "n_new", "n_used", "new_share", "view_share"]
    indexer = StringIndexer(inputCol="label", outputCol="_y", handleInvalid="keep", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=feats, outputCol="_x")
    forest = RandomForestClassifier(featuresCol="_x", labelCol="_y", weightCol="weight", numTrees=trees, maxDepth=depth, seed=seed,
                                    predictionCol="_p", probabilityCol="_prob", rawPredictionCol="_raw")
    train = weighted.filter(F.col("set") == "train")
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    names = IndexToString(inputCol="_p", outputCol="predicted", labels=model.stages[0].labels)
    scored = names.transform(model.transform(weighted))
    return scored.select("session_line", "set", "label", "predicted", F.array_max(vector_to_array("_prob")).alias("probability"))


# Reference SQL (DuckDB dialect, tables registered under their names) stating what some jobs return.

CATALOGUE_COVERAGE_SQL = """WITH ks AS (SELECT unnest([5, 20])::INTEGER AS k),
shown AS (SELECT DISTINCT model, k, unnest(items[1:k]) AS item_id FROM rank_lists, ks WHERE items IS NOT NULL)
SELECT model, k, count(m.item_id) AS covered_items, count(m.item_id) / (SELECT count(*) FROM item_meta) AS coverage
FROM shown LEFT JOIN item_meta m USING (item_id) GROUP BY 1, 2"""

REMAPPED_IDS_SQL = """WITH ids AS (SELECT item_id AS item, row_number() OVER (ORDER BY item_id) AS row_idx FROM item_vectors),
listed AS (SELECT list_id, generate_subscripts(items, 1)::INTEGER AS pos, unnest(items) AS item FROM rank_lists)
SELECT list_id, pos, item, coalesce(row_idx, 0) AS row_idx FROM listed LEFT JOIN ids USING (item)"""

ROUTED_LISTS_SQL = """WITH lines AS (
  SELECT line_no AS session_line, len(user_history)::INTEGER AS step, CASE WHEN len(user_history) <= 2 THEN 'most_popular' ELSE 'gru_session' END AS chosen
  FROM session_logs WHERE line_no IN (SELECT session_line FROM rank_lists))
SELECT l.session_line, step, chosen, items FROM lines l LEFT JOIN rank_lists r ON r.session_line = l.session_line AND r.model = l.chosen"""

HARDEST_NEGATIVES_SQL = """WITH v AS (SELECT item_id, vector::DOUBLE[] AS v, sqrt(list_inner_product(vector::DOUBLE[], vector::DOUBLE[])) AS norm FROM item_vectors WHERE vector IS NOT NULL),
listed AS (SELECT DISTINCT list_id, item_bought AS anchor, unnest(items) AS item FROM rank_lists JOIN session_logs ON line_no = session_line),
scored AS (SELECT list_id, anchor, item, list_inner_product(a.v, b.v) / (a.norm * b.norm) AS cosine
           FROM listed JOIN v a ON a.item_id = anchor JOIN v b ON b.item_id = item WHERE item <> anchor AND item <> 0 AND a.norm > 0 AND b.norm > 0)
SELECT list_id, anchor, item AS hardest, cosine FROM scored QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY cosine DESC, item) = 1"""
