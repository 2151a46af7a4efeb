import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = raw = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == raw.columns
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0 < len(kept) < raw.count()
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).select("doc_id").collect()} == kept
