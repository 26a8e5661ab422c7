"""A min-max scaler that is fitted once, stored, and used on later rows."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.arrays import round_half_up


def fit_scaler(rows: DataFrame, features: tuple[str, ...]) -> PipelineModel:
    """Learn each feature's least and greatest value."""
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="_assembled"), MinMaxScaler(inputCol="_assembled", outputCol="_scaled")]).fit(rows)


def store_scaler(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_scaler(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.read().session(spark).load(path)


def scale(model: PipelineModel, rows: DataFrame, name: str, digits: int = 3) -> DataFrame:
    """Add the scaled features as one array.

    Values beyond those learned from give numbers outside 0 to 1; a feature that had one value alone gives 0.
    """
    learned = model.stages[-1]
    constant = [float(high == low) for low, high in zip(learned.originalMin.toArray(), learned.originalMax.toArray())]
    numbers = F.zip_with(vector_to_array("_scaled"), F.array(*map(F.lit, constant)), lambda x, same: F.when(same == 1, 0.0).otherwise(round_half_up(x, digits)))
    return model.transform(rows).withColumn(name, numbers).drop("_assembled", "_scaled")
