"""Profiles of the source tables: what their numbers look like before features are built."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.sources.tables import SCHEMAS, read_table

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def numeric_quartiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(column_name, count, q25, median, q75) of every column of a whole or floating-point number.

    Null and NaN don't count.  The quartiles are values of the column whose rank is off by at most ``count / accuracy``.  They come from
    sketches of a bounded size, built for each part of the table in one reading and then merged.
    """
    fields = [f for f in rows.schema.fields if isinstance(f.dataType, NUMERIC)]
    if not fields:
        return rows.sparkSession.createDataFrame([], "column_name string, count long, q25 double, median double, q75 double")

    def profile(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = F.when(~F.isnan(value), value)
        return F.struct(F.lit(field.name).alias("column_name"), F.count(value).alias("count"), F.percentile_approx(value, list(QUARTILES.values()), accuracy).cast("array<double>").alias("at"))

    found = rows.agg(F.array(*map(profile, fields)).alias("profiles")).select(F.inline("profiles"))
    return found.select("column_name", "count", *[F.col("at")[k].alias(name) for k, name in enumerate(QUARTILES)])


def profile_numeric_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of every numeric column of all source tables, ids included."""
    tables = [numeric_quartiles(read_table(spark, base_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in SCHEMAS]
    return reduce(DataFrame.union, tables)
