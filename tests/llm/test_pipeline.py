"""The corpus pipeline from made-up raw documents to sequences."""

import corpus_pipeline
from tests.llm.test_documents import SCHEMA, rows


def test_pipeline_packs_what_every_stage_kept(spark, scratch):
    documents = spark.createDataFrame(rows(), SCHEMA)
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()}
    assert packed and packed <= {r[0] for r in rows()} - {202, 203, 204, 205, 206, 207}
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == documents.columns
