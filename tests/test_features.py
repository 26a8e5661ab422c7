"""The event feature table against the single-feature jobs and plain Python."""

import pytest

from sessionflow.operators.scaling import fit_scaler, scale


def by_key(df):
    return {(r["session_id"], r["event_pos"]): r for r in df.collect()}


def test_scaler_of_a_constant_feature(spark):
    rows = spark.createDataFrame([(1.0, 7), (3.0, 7)], "a double, b int")
    model = fit_scaler(rows, ("a", "b"))
    assert [r["x"] for r in scale(model, spark.createDataFrame([(5.0, 9)], "a double, b int"), "x").collect()] == [[2.0, 0.0]]
