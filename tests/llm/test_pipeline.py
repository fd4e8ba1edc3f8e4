from __future__ import annotations

import corpus_pipeline
from orderflow.session import read_table


def test_stages_keep_clean_documents_and_their_columns(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf_small).checkpoint()
        assert kept.columns == docs.columns
    assert 0.4 * docs.count() < kept.count() < docs.count()
    packed = corpus_pipeline.run(spark, sf_small)
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in kept.select("doc_id").collect()}
