"""Copies of texts without words."""

from __future__ import annotations

from strongroom.llm.near_duplicates import near_duplicates


def test_equal_texts_without_words_are_copies(spark):
    texts = [(1, ""), (2, ""), (3, None), (4, None), (5, "..."), (6, "..."), (7, "!")]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row.doc_id: row.class_id for row in found} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}
