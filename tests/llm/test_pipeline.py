import pytest

from parcelworks.llm.texts import read_table, written


def test_stages_keep_columns_and_drop_documents(spark, data_root):
    pipeline = pytest.importorskip("corpus_pipeline")
    tables = str(data_root / "sf0.01")
    docs = read_table(spark, tables, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in pipeline.STAGES:
        docs = written(stage(spark, docs, tables), "stage")
        counts.append(docs.count())
        if name != "token ids":
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] > counts[3] > counts[4] == counts[5] > counts[0] // 2
    assert docs.where("not restored").count() == 0
