"""Loose matches at the border of a document. All texts here are made up."""

from __future__ import annotations

from strongroom.llm.decontamination import contamination


def test_a_loose_match_counts_for_the_document_that_holds_it(spark):
    item = "one two three four five six seven eight nine ten".split()
    swapped = [item[1], item[0], *item[2:]]
    others = [word for word in reversed(item) if word != "two"]  # makes "two" the rarest word
    documents = spark.createDataFrame([(1, " ".join(others)), (2, " ".join(swapped))], "doc_id long, text string").coalesce(1)
    found = contamination(documents, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")).collect()
    assert {row.doc_id: (row.n_hit, row.n_near) for row in found} == {1: (0, 0), 2: (0, 1)}
