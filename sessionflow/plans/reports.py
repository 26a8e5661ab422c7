"""Run reports: flatten metric and parameter records of evaluation runs and compare runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.sources.tables import read_table


def _num(text: Column, path: str, kind: str) -> Column:
    """A JSON field as a number; a missing key, JSON null or unparsable text gives null."""
    raw = F.get_json_object(text, path)
    if kind == "long":
        return F.coalesce(raw.try_cast("bigint"), F.when(raw.try_cast("double") == F.floor(raw.try_cast("double")), raw.try_cast("double").try_cast("bigint")))
    return raw.try_cast("double")


def flatten_reports(reports: DataFrame) -> DataFrame:
    parts = F.split("report_path", "/")
    pos = F.array_position(parts, "evaluation")
    model = F.when(pos > 0, F.try_element_at(parts, (pos + 1).cast("int")))
    m, p = F.col("metrics"), F.col("params")
    return reports.select(
        "report_path",
        model.alias("model"),
        "model_task",
        _num(m, "$.count", "long").alias("count"),
        _num(m, "$.ndcg_ml", "double").alias("ndcg_ml"),
        _num(m, "$.mrr_at_10", "double").alias("mrr_at_10"),
        _num(m, "$.ndcg_at_10", "double").alias("ndcg_at_10"),
        _num(m, "$.percent_limit", "double").alias("percent_limit"),
        _num(p, "$.learning_rate", "double").alias("learning_rate"),
        _num(p, "$.batch_size", "long").alias("batch_size"),
        _num(p, "$.model_arguments.n_factors", "long").alias("n_factors"),
    )


def compare_run_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run with its main metrics and parameters, ranked within its model by graded nDCG."""
    flat = flatten_reports(read_table(spark, base_dir, "run_reports"))
    w = Window.partitionBy("model").orderBy(F.col("ndcg_ml").desc_nulls_last(), F.col("report_path"))
    return flat.withColumn("rank_in_model", F.row_number().over(w).cast("int"))


RUN_REPORTS_SQL = """WITH f AS (
  SELECT report_path,
         CASE WHEN list_position(string_split(report_path, '/'), 'evaluation') > 0
              THEN string_split(report_path, '/')[list_position(string_split(report_path, '/'), 'evaluation') + 1] END AS model,
         model_task,
         try_cast(json_extract_string(try_cast(metrics AS JSON), '$.count') AS BIGINT) AS count,
         try_cast(json_extract_string(try_cast(metrics AS JSON), '$.ndcg_ml') AS DOUBLE) AS ndcg_ml,
         try_cast(json_extract_string(try_cast(metrics AS JSON), '$.mrr_at_10') AS DOUBLE) AS mrr_at_10,
         try_cast(json_extract_string(try_cast(metrics AS JSON), '$.ndcg_at_10') AS DOUBLE) AS ndcg_at_10,
         try_cast(json_extract_string(try_cast(metrics AS JSON), '$.percent_limit') AS DOUBLE) AS percent_limit,
         try_cast(json_extract_string(try_cast(params AS JSON), '$.learning_rate') AS DOUBLE) AS learning_rate,
         try_cast(json_extract_string(try_cast(params AS JSON), '$.batch_size') AS BIGINT) AS batch_size,
         try_cast(json_extract_string(try_cast(params AS JSON), '$.model_arguments.n_factors') AS BIGINT) AS n_factors
  FROM run_reports)
SELECT *, row_number() OVER (PARTITION BY model ORDER BY ndcg_ml DESC NULLS LAST, report_path)::INTEGER AS rank_in_model FROM f"""
