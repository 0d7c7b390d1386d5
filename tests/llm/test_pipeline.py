"""The stages in a row, from stored documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_documents_become_full_sequences(spark, small_dir):
    docs = {r.doc_id for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, small_dir)
    rows = packed.select("doc_id", "piece", "length", "sequence_id", "offset").orderBy("sequence_id", "offset").collect()
    assert rows and {r.doc_id for r in rows} < docs
    filled = {}
    for r in rows:
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2_048
    uses = [(r.doc_id, r.piece) for r in rows]
    assert max(map(uses.count, set(uses))) <= 3
