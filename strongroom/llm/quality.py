"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs are counted: one over documents labelled as
good, one over all documents. A document's score is its mean log ratio of the two, so text that
the good documents would hardly produce scores low. As many documents are drawn, without
replacement and with odds that rise with the score (Gumbel top-k), as have an acceptable score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.text import Numbering, chunks, hashes, mixed
from strongroom.operators.keys import assign_surrogate_keys
from strongroom.session import staged

BUCKETS = 8192
"""Hash buckets of words and word pairs."""

MAX_TARGET_DOCUMENTS = 20_000
"""Documents labelled as good that the target model is learned from, at most."""

SMOOTHING = 10.0
"""Occurrences added to each bucket of both models."""

PRIOR_FEATURES = 20
"""Neutral features added to each document, so that a few odd words do not condemn a short one."""

ACCEPTABLE = -0.1
"""Lowest mean log ratio that counts as acceptable; sets how many documents are drawn."""

TEMPERATURE = 0.002
"""Odds are exp(score / temperature): the lower, the less chance decides."""

_TOKENS = re.compile(r"[^\W_]+|[^\w\s]+|_+")
_REPEATED = np.uint64(7)


def _features(texts: list[str | None]) -> list[np.ndarray]:
    """Buckets of the words, signs and adjacent pairs of each text; a repeated word is one kind of pair."""
    terms = Numbering()
    found = [np.fromiter(map(terms.__getitem__, _TOKENS.findall(text or "")), np.int64) for text in texts]
    hashed = hashes([term.encode() for term in terms])
    out = []
    for numbers in found:
        own = hashed[numbers]
        pairs = np.where(own[1:] == own[:-1], _REPEATED, own[1:] * np.uint64(31) + own[:-1])
        out.append((mixed(np.concatenate([own, pairs])) % np.uint64(BUCKETS)).astype(np.int64))
    return out


def log_ratios(documents: DataFrame, labels: DataFrame, max_target: int = MAX_TARGET_DOCUMENTS) -> np.ndarray:
    """Per bucket, the log ratio of the target model to the model of all documents.

    Documents with ``quality`` 1 in ``labels`` are the target, a repeatable sample beyond
    ``max_target``. Without any the ratios are 0 and nothing is told apart.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("good")).distinct() \
        .orderBy(F.xxhash64("good"), "good").limit(max_target)
    told = documents.join(F.broadcast(good), documents["doc_id"] == good["good"], "left").select(
        documents["text"].cast("string").alias("text"), F.col("good").isNotNull().alias("good"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((2, BUCKETS), np.int64)
        for batch in chunks(batches):
            for is_good, features in zip(batch["good"].to_pylist(), _features(batch["text"].to_pylist())):
                counted = np.bincount(features, minlength=BUCKETS)
                n[1] += counted
                if is_good:
                    n[0] += counted
        used = np.flatnonzero(n[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[0][used]), pa.array(n[1][used])],
                                         ["bucket", "target", "raw"])

    counts = np.zeros((2, BUCKETS))
    for row in told.mapInArrow(count, "bucket long, target long, raw long").groupBy("bucket").agg(
            F.sum("target").alias("target"), F.sum("raw").alias("raw")).collect():
        counts[:, row["bucket"]] = row["target"], row["raw"]
    if not counts[0].sum():
        return np.zeros(BUCKETS)
    expected = counts[1] * counts[0].sum() / counts[1].sum()
    return np.log(counts[0] + SMOOTHING) - np.log(expected + SMOOTHING)


def select_by_quality(documents: DataFrame, labels: DataFrame, seed: int = 1) -> DataFrame:
    """One row per document row: doc_id, score, accepted (drawn).

    Null and texts without words or signs score 0, which is acceptable. Repeated rows are drawn
    or left together as far as the number drawn allows. Other columns are not read.
    """
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(documents, labels))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            scores = [ratios.value[f].sum() / (len(f) + PRIOR_FEATURES)
                      for f in _features(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = staged(documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        score, f"doc_id {kind}, score double"), "quality-scores")
    n_drawn = scored.where(F.col("score") >= ACCEPTABLE).count()
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = scored.withColumn("key", F.col("score") / TEMPERATURE - F.log(-F.log(uniform)))
    ranked = assign_surrogate_keys(keyed, "rank", [F.col("key").desc(), F.col("doc_id")])
    return ranked.select("doc_id", "score", (F.col("rank") <= n_drawn).alias("accepted"))
