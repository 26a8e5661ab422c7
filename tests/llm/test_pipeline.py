"""The stages one by one over odd rows, and their order."""

import corpus_pipeline as pipeline
from sessionflow.llm.tables import stored

from .rows import ROWS, documents


def test_each_stage_keeps_the_columns_and_takes_odd_rows(spark):
    for name, stage in pipeline.STAGES[:-1]:
        for docs in (documents(spark), documents(spark).limit(0)):
            assert stage(spark, docs, "").schema.names == docs.schema.names, name
            assert stage(spark, docs, "").count() <= 3 * len(ROWS)
    assert pipeline.encode(spark, documents(spark), "").count() == len(ROWS)


def test_copies_go_and_other_rows_stay(spark):
    kept = [(r.doc_id, r.text) for r in pipeline.drop_copies(spark, documents(spark), "").collect()]
    assert sorted(str(k) for k, _ in kept) == ["1", "12", "20", "3", "30", "5", "8", "None"]
    near = pipeline.drop_near_copies(spark, stored(documents(spark), "rows"), "").collect()
    assert sorted(str(r.doc_id) for r in near) == ["1", "20", "3", "30", "5", "None"]


def test_kept_keys_are_not_broadcast(spark, capsys):
    pipeline.drop_near_copies(spark, stored(documents(spark), "rows"), "").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
