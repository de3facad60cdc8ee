"""The pipeline on rows whose ids repeat or are missing. All texts here are made up."""

from __future__ import annotations

import hashlib
from collections import Counter

import corpus_pipeline


def test_rows_are_judged_one_by_one(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{i}" for i in range(20))
    rows = [(None, text("a")), (None, text("leak")), (7, text("b")), (7, text("leak")), (8, text("c")), (8, text("c")),
            (None, text("d")), (None, text("d")), (9, text("a")), (None, None)]
    for name, frame in {
        "documents": spark.createDataFrame(rows, "doc_id long, text string"),
        "labels": spark.createDataFrame([], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, text("leak"))], "item_id long, text string"),
    }.items():
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    found = Counter((row.doc_id, row.decoded_sha256) for row in corpus_pipeline.run(spark, str(tmp_path)).collect())
    kept = [(9, text("a")), (7, text("b")), (8, text("c")), (None, text("d")), (None, "")]
    assert found == Counter((i, hashlib.sha256(own.encode()).hexdigest()) for i, own in kept)
