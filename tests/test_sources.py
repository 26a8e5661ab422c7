import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.sources import read_csv_with_arrays, read_json_records, read_vectors_text, write_csv, write_json_reports, write_vectors_text
from sessionflow.sources.tables import read_table


def test_vector_text_round_trip(spark, sf001, tmp_path):
    vecs = read_table(spark, sf001, "item_vectors").select(F.col("item_id").alias("item"), "vector")
    path = str(tmp_path / "vectors")
    write_vectors_text(vecs, path)
    back = {r["item"]: list(r["vector"]) for r in read_vectors_text(spark, path).collect()}
    want = {r["item"]: list(r["vector"]) for r in vecs.filter(F.col("vector").isNotNull()).collect()}
    assert back == want


def test_vector_text_odd_rows(spark, tmp_path):
    # made-up rows for the test: a null vector, negative and tiny numbers, a one-number vector
    rows = [(1, [0.5, -2.25, 1e-7]), (2, None), (3, [3.0]), (-4, [-0.0, 7.125])]
    df = spark.createDataFrame(rows, "item bigint, vector array<float>")
    path = str(tmp_path / "odd_vectors")
    write_vectors_text(df, path)
    back = {r["item"]: list(r["vector"]) for r in read_vectors_text(spark, path).collect()}
    want = {i: [float(T.FloatType().fromInternal(x)) for x in v] for i, v in rows if v is not None}
    assert set(back) == set(want)
    for k in want:
        assert all(abs(a - b) <= 1e-12 + 1e-6 * abs(b) for a, b in zip(back[k], want[k]))


def test_csv_array_columns_round_trip(spark, tmp_path):
    # made-up rows for the test: empty and null arrays, text with the separator and quotes
    schema = T.StructType(
        [
            T.StructField("session_line", T.LongType()),
            T.StructField("items", T.ArrayType(T.LongType())),
            T.StructField("note", T.StringType()),
            T.StructField("prices", T.ArrayType(T.DoubleType())),
        ]
    )
    rows = [(1, [5, 3, 9], "a,b", [1.5, None]), (2, [], 'say "hi"', []), (3, None, None, None), (4, [7], "", [0.25])]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "lists_csv")
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv_with_arrays(spark, path, schema).collect())
    # an empty text value reads back as null: CSV does not tell the two apart
    want = sorted((a, b, c if c != "" else None, d) for a, b, c, d in rows)
    assert back == want


def test_json_records_found_recursively(spark, tmp_path):
    # made-up metric records for the test: one written by Spark, one indented file in a nested folder
    schema = T.StructType([T.StructField("model_task", T.StringType()), T.StructField("count", T.LongType()), T.StructField("mrr_at_10", T.DoubleType())])
    report = spark.createDataFrame([("knn____r1", 100, 0.25)], schema)
    write_json_reports(report, str(tmp_path / "reports" / "knn"), "model_task")
    nested = tmp_path / "reports" / "pop" / "task"
    nested.mkdir(parents=True)
    (nested / "metrics.json").write_text(json.dumps({"model_task": "pop____r2", "count": 7, "mrr_at_10": None}, indent=2))
    got = read_json_records(spark, str(tmp_path / "reports"), schema, multiline=False)
    single_line = {r["model_task"] for r in got.collect() if r["model_task"]}
    assert "knn____r1" in single_line
    multi = read_json_records(spark, str(nested), schema)
    rows = [(r["model_task"], r["count"], r["mrr_at_10"]) for r in multi.collect()]
    assert rows == [("pop____r2", 7, None)]
    assert multi.first()["source_file"].endswith("metrics.json")


def test_json_reports_have_one_file_for_each_model(spark, tmp_path):
    reports = spark.createDataFrame([(f"m{k}", k) for k in range(5)], "model string, count bigint")
    write_json_reports(reports, str(tmp_path / "reports"), "model")
    files = sorted((tmp_path / "reports").rglob("part-*.json"))
    assert len(files) == 5 and all(f.read_text().count("\n") == 1 for f in files)
