"""Jobs over text files: the raw click exports as their sources deliver them, and finished submission files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.operators import events as E
from sessionflow.operators import interactions as I
from sessionflow.operators import ranking as R
from sessionflow.operators.ordering import global_row_number
from sessionflow.session import output_dir
from sessionflow.sources.sinks import write_table
from sessionflow.sources.tables import SCHEMAS, read_csv_header, read_csv_positional, read_json_lines, read_json_with_defaults, read_table


def viewed_items(lines: DataFrame) -> DataFrame:
    """Views of nested histories as interactions; a line is a session."""
    views = E.explode_sessions(lines).where((F.col("event_type") == "view") & E.item_of("event_info").isNotNull())
    return views.select(F.col("session_id").alias("SessionID"), E.item_of("event_info").alias("ItemID"), F.col("event_timestamp").alias("Timestamp"))


def unify_exports(spark: SparkSession, view_log: str, article_clicks: str, shop_clicks: str, session_logs: str, out_dir: str | None = None) -> DataFrame:
    """One interaction table from four exports: earliest time and number of rows per source, session and item.

    Paths may be files, folders or globs.  The view log is separated by ``;`` and the article clicks by ``,``, both with a
    header; the shop clicks have none, and the histories are JSON lines.  Rows without a readable time are left out; when
    writing, a report counts them.
    """
    sources = {
        "view_log": I.from_view_log(read_csv_header(spark, view_log, SCHEMAS["view_log"], ";")),
        "article_clicks": I.from_article_clicks(read_csv_header(spark, article_clicks, SCHEMAS["article_clicks"], ",")),
        "shop_clicks": I.from_shop_clicks(read_csv_positional(spark, shop_clicks, SCHEMAS["shop_clicks"])),
        "session_logs": viewed_items(read_json_lines(spark, session_logs, SCHEMAS["session_logs"])),
    }
    first, *others = [rows.select(F.lit(name).alias("source"), "SessionID", "ItemID", "Timestamp") for name, rows in sources.items()]
    for rows in others:
        first = first.union(rows)
    table = first.where("Timestamp is not null").groupBy("source", "SessionID", "ItemID").agg(F.min("Timestamp").alias("Timestamp"), F.count(F.lit(1)).alias("rows_seen"))
    out = out_dir or output_dir(spark)
    if not out:
        return table
    report = first.groupBy("source").agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(F.col("Timestamp").isNull()).alias("rows_left_out"))
    write_table(report, f"{out}/unified_report")
    return spark.read.parquet(write_table(table, f"{out}/unified_interactions"))


def load_histories(spark: SparkSession, paths: str | list[str], out_dir: str | None = None) -> DataFrame:
    """History files with and without the purchase column as one table.

    ``kind`` is 'known' for lines whose file has the column, also where it is null, and 'open' for those still to be answered, which get 0.
    """
    rows = read_json_with_defaults(spark, paths, SCHEMAS["session_logs"], {"item_bought": 0})
    kind = F.when(F.array_contains("keys", "item_bought"), "known").otherwise("open").alias("kind")
    table = rows.select("line_no", kind, "item_bought", "user_history")
    out = out_dir or output_dir(spark)
    return spark.read.parquet(write_table(table, f"{out}/histories")) if out else table


def numbered_lines(spark: SparkSession, path: str, size: int) -> DataFrame:
    """``(file_line, items)`` of header-less files of ``size`` ids a line, numbered through in order of file names."""
    schema = T.StructType([T.StructField(f"id_{i}", T.LongType()) for i in range(1, size + 1)])
    rows = read_csv_positional(spark, path, schema).select(
        F.array(*schema.names).alias("items"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    # a block of a file is read in one go, so row ids rise along its lines
    return global_row_number(rows, ["file", "block", "row"], "file_line").select("file_line", "items")


def score_submission(spark: SparkSession, base_dir: str, path: str, session_lines: DataFrame, size: int = 10, out_dir: str | None = None) -> DataFrame:
    """Metrics of each list of a submission file against the item bought.

    The file has no key: its n-th line answers the n-th smallest ``session_line``.  Lines without a known purchase are left out.
    """
    answered = global_row_number(session_lines.select("session_line").distinct(), ["session_line"], "file_line")
    lists = numbered_lines(spark, path, size).join(answered, "file_line")
    judged = R.list_metrics(R.evaluated_lists(lists, read_table(spark, base_dir, "session_logs"), read_table(spark, base_dir, "item_meta")))
    metrics = ["ap", "mrr_at_10", "ndcg_at_10", "ndcg_ml"]
    hit = F.nullif(F.array_position("items", F.col("target")), F.lit(0)).cast("int")
    scores = judged.select("file_line", "session_line", "items", hit.alias("hit_pos"), *metrics)
    out = out_dir or output_dir(spark)
    if out:
        write_table(scores.agg(F.count(F.lit(1)).alias("count"), *[F.avg(m).alias(m) for m in metrics]), f"{out}/submission_report")
    return scores
