"""Declared schemas of the raw logs and readers for them.

Every reader applies a declared ``StructType``: no schema inference, and Parquet scans only read
the columns a job selects (Catalyst prunes them from ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT = T.StructType(
    [
        T.StructField("event_info", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("event_type", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    # item views of a shop: ms offset into the day of the view
    "view_log": T.StructType(
        [
            T.StructField("session_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("timeframe", T.LongType()),
            T.StructField("eventdate", T.DateType()),
        ]
    ),
    # nested marketplace browsing histories, one line per history
    "session_logs": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("user_history", T.ArrayType(EVENT)),
            T.StructField("item_bought", T.LongType()),
        ]
    ),
    # marketplace catalogue
    "item_meta": T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("category_id", T.StringType()),
            T.StructField("condition", T.StringType()),
            T.StructField("domain_id", T.StringType()),
            T.StructField("product_id", T.LongType()),
        ]
    ),
    # item embeddings
    "item_vectors": T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("vector", T.ArrayType(T.FloatType())),
        ]
    ),
    # news article clicks
    "article_clicks": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("session_id", T.LongType()),
            T.StructField("session_start", T.LongType()),
            T.StructField("session_size", T.IntegerType()),
            T.StructField("click_article_id", T.LongType()),
            T.StructField("click_timestamp", T.LongType()),
            T.StructField("click_environment", T.IntegerType()),
            T.StructField("click_device_group", T.IntegerType()),
            T.StructField("click_os", T.IntegerType()),
            T.StructField("click_country", T.IntegerType()),
            T.StructField("click_region", T.IntegerType()),
            T.StructField("click_referrer_type", T.IntegerType()),
        ]
    ),
    # header-less click export of a second shop: session, ISO time, item, category
    "shop_clicks": T.StructType(
        [
            T.StructField("session_id", T.LongType()),
            T.StructField("click_time", T.StringType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("category", T.StringType()),
        ]
    ),
    # model top lists, best first
    "rank_lists": T.StructType(
        [
            T.StructField("list_id", T.LongType()),
            T.StructField("session_line", T.LongType()),
            T.StructField("model", T.StringType()),
            T.StructField("items", T.ArrayType(T.LongType())),
        ]
    ),
    # evaluation run records with JSON text payloads
    "run_reports": T.StructType(
        [
            T.StructField("report_path", T.StringType()),
            T.StructField("model_task", T.StringType()),
            T.StructField("metrics", T.StringType()),
            T.StructField("params", T.StringType()),
        ]
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_positional(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give the columns of an export the declared names and types by position, whatever it called them."""
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"export has {len(df.columns)} columns, schema needs {len(schema.fields)}")
    cols = [df[df.columns[i]].cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return df.select(*cols)


def read_shop_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shop click export as delivered (Parquet copy), columns taken by position."""
    raw = spark.read.parquet(table_path(base_dir, "shop_clicks"))
    return read_positional(raw, SCHEMAS["shop_clicks"])


def read_csv_positional(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """A header-less CSV export with a declared positional schema (no inference)."""
    return spark.read.schema(schema).option("header", "false").option("sep", sep).option("mode", "PERMISSIVE").csv(path)


def read_csv_header(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """A delimited file with a header line, e.g. a ';'-separated view log."""
    return spark.read.schema(schema).option("header", "true").option("sep", sep).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON-lines files (nested histories, catalogue) read with a declared schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_json_with_defaults(spark: SparkSession, path: str | list[str], schema: T.StructType, defaults: dict[str, object]) -> DataFrame:
    """JSON-lines files of which some lack columns: these get their default, while a null that a file holds stays null."""
    lines = spark.read.text(path).select(F.from_json("value", schema).alias("row"), F.json_object_keys("value").alias("keys"))
    given = lambda name: F.array_contains("keys", name) if name in defaults else F.lit(True)
    return lines.select(*[F.when(given(f.name), F.col("row")[f.name]).otherwise(F.lit(defaults.get(f.name)).cast(f.dataType)).alias(f.name) for f in schema.fields], "keys")


def read_vectors_text(spark: SparkSession, path: str, key: str = "item") -> DataFrame:
    """Tab-separated embedding text (key, then numbers) as ``(key bigint, vector array<float>)``."""
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(path).filter(F.length("value") > 0).select(
        parts[0].cast("bigint").alias(key), F.slice(parts, 2, F.size(parts) - 1).cast("array<float>").alias("vector")
    )


def read_csv_with_arrays(spark: SparkSession, path: str, schema: T.StructType, header: bool = True, sep: str = ",") -> DataFrame:
    """A CSV folder whose array / struct columns hold JSON text, parsed back into ``schema``'s types.

    Empty text values read back as null, as CSV cannot tell them apart.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(text_schema).option("header", str(header).lower()).option("sep", sep).csv(path)
    cols = []
    for f in schema.fields:
        nested = isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
        cols.append((F.from_json(F.col(f.name), f.dataType) if nested else F.col(f.name).cast(f.dataType)).alias(f.name))
    return raw.select(*cols)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """JSON record files found anywhere below ``path`` (one object per file when multi-line), with the
    file each record came from."""
    return (
        spark.read.schema(schema)
        .option("multiLine", str(multiline).lower())
        .option("recursiveFileLookup", "true")
        .json(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
