import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    first = docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, base), "stage")
        assert docs.columns == first.columns, name
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.7 * first.count()
    packed = corpus_pipeline.pack(spark, docs, base)
    assert packed.select("doc_id").distinct().count() == kept[-1]
