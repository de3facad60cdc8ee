"""Search of many queries at once against scores of every document. The texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from strongroom.llm import search


def shard_and_block(seed, n_docs, n_queries, n_terms):
    """A shard and a block of queries."""
    draw = np.random.default_rng(seed)
    times = draw.poisson(2.0 / np.arange(1, n_terms + 1), (n_docs, n_terms)).T
    times[:, n_docs // 2:] *= np.arange(n_terms)[:, None] % 2
    times[times.sum(axis=1) == 0, 0] = 1
    terms, places = np.nonzero(times)
    row = {"terms": np.arange(n_terms, dtype=np.uint64).tobytes(), "ends": np.cumsum((times > 0).sum(axis=1)).tobytes(),
           "places": places.astype(np.int32).tobytes(), "times": times[terms, places].astype(np.int32).tobytes(),
           "lengths": times.sum(axis=0).tobytes()}
    weights = draw.random((n_queries, n_terms)) * (draw.random((n_queries, n_terms)) < 0.3)
    owners, words = np.nonzero(weights)
    block = {"vocabulary": np.arange(n_terms, dtype=np.uint64).tobytes(), "owners": owners.astype(np.int32).tobytes(),
             "words": words.astype(np.int32).tobytes(), "weights": weights[owners, words].tobytes()}
    return row, block


@pytest.mark.parametrize("frequent", [0.0, 0.1, 1.0])
def test_best_of_several_shards_equal_full_scores(monkeypatch, frequent):
    monkeypatch.setattr(search, "FREQUENT", frequent)
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(search, "POSTINGS_AT_ONCE", 50)
    best, scores, block = search.Best(pa.array(range(20)), 3), [], shard_and_block(9, 90, 20, 40)[1]
    for number in range(4):
        row = shard_and_block(number, 90, 20, 40)[0]
        full = all_scores(block, row)
        shard = search.Shard(row, pa.array(range(number * 90, number * 90 + 90)), 5.0)
        query, place, score = shard.best(block, 20, best.least.copy(), 3)
        np.testing.assert_allclose(score, full[query, place])
        best.add(query, shard.doc_ids.take(pa.array(place)), score)
        scores.append(full)
    found = pa.Table.from_batches(best.batches()).to_pylist()
    wanted = np.hstack(scores)
    for query in range(20):
        order = sorted((-round(score, 9), doc) for doc, score in enumerate(wanted[query]) if score > 0)[:3]
        assert [hit["doc_id"] for hit in found if hit["query_id"] == query] == [doc for _, doc in order]


def all_scores(block, row):
    """Scores of a block's queries on every document of a shard."""
    n_terms = len(row["terms"]) // 8
    weights = np.zeros((20, n_terms))
    weights[np.frombuffer(block["owners"], np.int32), np.frombuffer(block["words"], np.int32)] = np.frombuffer(block["weights"])
    lengths, ends = np.frombuffer(row["lengths"], np.int64), np.frombuffer(row["ends"], np.int64)
    times = np.zeros((n_terms, len(lengths)))
    times[np.repeat(np.arange(n_terms), np.diff(ends, prepend=0)), np.frombuffer(row["places"], np.int32)] = np.frombuffer(row["times"], np.int32)
    return weights @ (times * 2.2 / (times + 1.2 * (0.25 + 0.75 * lengths / 5.0)))


def test_repeated_documents_and_ties_go_by_id(spark):
    random.seed(1)
    words = ["cloud", "lamp", "grass"]
    texts = [(i, " ".join(random.choices(words, k=6)) if i % 3 else "river stone river") for i in range(60)]
    frame = spark.createDataFrame([*texts, texts[3], (None, "river stone river")], "doc_id long, text string")
    rows = search.top_documents(frame, frame.where("doc_id = 0").selectExpr("doc_id AS query_id", "text"), 6).orderBy("rank").collect()
    assert [row.doc_id for row in rows] == [None, 0, 3, 3, 6, 9]
    assert search.top_documents(frame.limit(0), frame.selectExpr("doc_id AS query_id", "text")).count() == 0


def test_hits_of_a_query_do_not_grow_with_the_number_of_shards(spark, monkeypatch):
    """Many files of documents in two invented languages; a column named kind is not read."""
    monkeypatch.setattr(search, "HITS_OF_FEW_QUERIES", 0, raising=False)
    stored, staged = {}, search.staged
    monkeypatch.setattr(search, "staged", lambda frame, label: stored.setdefault(label, staged(frame, label)))
    random.seed(2)
    languages = ["cloud lamp grass river stone".split(), "nube flor campo calle sol".split()]
    texts = [(i, " ".join(random.choices(languages[i % 2], k=12)), "note") for i in range(400)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, kind string").repartition(40)
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "1000")
    try:
        found = search.top_documents(frame, frame.where("doc_id < 2").selectExpr("doc_id AS query_id", "text"), 5).collect()
        hits = stored["search-hits"].count()
    finally:
        spark.conf.set(name, before)
    assert len(found) == 10 and all(row.doc_id % 2 == row.query_id for row in found)
    assert hits <= 2 * 5 * 16
