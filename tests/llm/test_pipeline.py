"""The whole pipeline over a small data set."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_packs_what_the_stages_keep(spark, data_root):
    folder = str(data_root / "odd")
    docs = corpus_pipeline.table(spark, folder, "documents")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = corpus_pipeline.saved(after, "test")
    kept = {row.doc_id for row in docs.select("doc_id").collect()}
    assert before / 2 < len(kept) < before
    packed = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == kept
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0
