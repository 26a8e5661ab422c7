from sessionflow.plans import reports as RP
from tests.helpers import assert_same


def test_run_reports(spark, sf001):
    assert_same(RP.compare_run_reports(spark, sf001), sf001, RP.RUN_REPORTS_SQL)


def test_run_reports_odd(spark, odd):
    assert_same(RP.compare_run_reports(spark, odd), odd, RP.RUN_REPORTS_SQL)


def test_unparsable_and_missing_json(spark):
    # made-up report records for the test: one broken JSON text, one with a null and a missing key
    rows = [
        ("out/evaluation/A/r/x/metrics.json", "a____1", '{"count": 3, "ndcg_ml": 0.5}', '{"model_arguments": {"n_factors": 8}}'),
        ("out/evaluation/A/r/y/metrics.json", "a____2", "{not json", None),
        ("out/evaluation/B/r/z/metrics.json", "b____3", '{\n  "count": null,\n  "ndcg_ml": 0.7\n}', '{"batch_size": 64}'),
    ]
    df = spark.createDataFrame(rows, "report_path string, model_task string, metrics string, params string")
    out = {r["model_task"]: r for r in RP.flatten_reports(df).collect()}
    assert out["a____1"]["count"] == 3 and out["a____1"]["n_factors"] == 8 and out["a____1"]["model"] == "A"
    assert out["a____2"]["count"] is None and out["a____2"]["ndcg_ml"] is None
    assert out["b____3"]["count"] is None and out["b____3"]["ndcg_ml"] == 0.7 and out["b____3"]["batch_size"] == 64
