"""Exact BM25 top-k search with block-max pruning.

Documents are indexed in shards, and many queries meet a shard at once. Rare words are scored from
their postings. Frequent words lie in a matrix, of which the shard also keeps the largest entries per
block of documents: these bound what a block can still add, and only blocks that can reach a query's k
best so far are multiplied out. Texts of a kind, such as those in one language, share shards and blocks
of queries: most words of other shards then concern no query of a block. Document frequencies and lengths
are those of the whole collection, so the best of all shards are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strongroom.llm.text import Numbering, chunks, hashes, text_bytes, words
from strongroom.session import staged

K1, B = 1.2, 0.75
BLOCK_DOCUMENTS = 64
QUERIES_AT_ONCE = 1000
BLOCKS_PER_TASK = 16
"""Query blocks that a task keeps in memory while shards pass."""
SHARD_DOCUMENTS = 4096
KINDS = 4
KIND_SAMPLE = 2000
"""Documents from which the kinds of text are learnt. They decide what is stored together, not what is found."""
SHARD_GROUPS = 16
"""Groups of shards that each give a query's best documents, however many shards there are."""
HITS_OF_FEW_QUERIES = 1_000_000
"""Few queries may meet more groups, as long as these give no more hits than this."""
FREQUENT = 0.04
"""Share of a shard's documents from which on a word counts as frequent."""
POSTINGS_AT_ONCE = 60_000
TIE = 1e-8
"""Scores this close may be equal after rounding."""
_SHARD = ("doc_ids", "lengths", "terms", "ends", "places", "times")


def _packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def text_kinds(documents: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learns kinds of text from the words that texts begin with; the result adds a column ``kind`` to texts."""
    def beginnings(texts: DataFrame) -> DataFrame:
        return texts.withColumn("_words", F.split(F.lower(F.substring(F.coalesce(F.col("text").cast("string"), F.lit("")), 1, 600)), " "))

    n_documents = documents.count()
    if not n_documents:
        return lambda texts: texts.withColumn("kind", F.lit(0))
    sample = staged(beginnings(documents.sample(min(1.0, KIND_SAMPLE / n_documents), seed=1)).select("_words"), "kind-sample")
    model = Pipeline(stages=[
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=256), Normalizer(inputCol="_counts", outputCol="_profile"),
        KMeans(featuresCol="_profile", predictionCol="kind", k=KINDS, seed=1)]).fit(sample.coalesce(1))
    return lambda texts: model.transform(beginnings(texts)).drop("_words", "_counts", "_profile")


def _of_one_kind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.flatnonzero(np.diff(batch["kind"].to_numpy(), append=-1)) + 1
        for start, end in zip([0, *ends.tolist()], ends.tolist()):
            for first in range(start, end, SHARD_DOCUMENTS):
                yield batch.slice(first, min(SHARD_DOCUMENTS, end - first))


def index_shards(documents: DataFrame) -> DataFrame:
    """One row per shard: its documents, and per term (sorted hashes) where it occurs how often.

    A shard holds documents of one ``kind``.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(_of_one_kind(batches)):
            terms = Numbering()
            found = [np.fromiter(map(terms.__getitem__, words(text)), np.int64) for text in text_bytes(batch)]
            hashed = hashes(terms)
            order = np.argsort(hashed)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            owner = np.repeat(np.arange(len(found)), lengths)
            keys, times = np.unique(rank[np.concatenate(found)] * len(found) + owner, return_counts=True)
            ends = np.cumsum(np.bincount(keys // len(found), minlength=len(order)))
            yield pa.RecordBatch.from_pylist([{
                "doc_ids": batch["doc_id"].to_pylist(), "lengths": lengths.tobytes(), "terms": hashed[order].tobytes(),
                "ends": ends.tobytes(), "places": _packed((keys % len(found)).astype(np.int32).tobytes()),
                "times": _packed(times.astype(np.int32).tobytes()),
            }], schema=pa.schema([("doc_ids", pa.list_(batch["doc_id"].type)), *((name, pa.binary()) for name in _SHARD[1:])]))

    return staged(documents.select("doc_id", F.col("text").cast("string").alias("text"), "kind").sortWithinPartitions("kind").mapInArrow(
        index, f"doc_ids array<{kind}>, " + ", ".join(f"{name} binary" for name in _SHARD[1:])), "shards")


def _term_statistics(shards: DataFrame) -> tuple[DataFrame, int, int]:
    """Documents per term, number of documents and of words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, ends, lengths in zip(*(batch[name].to_pylist() for name in ("terms", "ends", "lengths"))):
                n = np.diff(np.frombuffer(ends, np.int64), prepend=0)
                sizes = np.frombuffer(lengths, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None, None, *np.frombuffer(terms, np.int64).tolist()], pa.int64()),
                     pa.array([len(sizes), -int(sizes.sum()), *n.tolist()], pa.int64())], ["term", "n"])

    counted = staged(shards.select("terms", "ends", "lengths").mapInArrow(count, "term long, n long"), "term-counts")
    n_documents, n_words = counted.where("term IS NULL").agg(
        F.coalesce(F.sum(F.when(F.col("n") > 0, F.col("n"))), F.lit(0)),
        F.coalesce(-F.sum(F.when(F.col("n") <= 0, F.col("n"))), F.lit(0))).first()
    return counted.where("term IS NOT NULL").groupBy("term").agg(F.sum("n").alias("n")), n_documents, n_words


class Shard:
    """A shard in memory: postings of its rare words, and a matrix of the frequent ones with bounds per block."""

    def __init__(self, row: dict, doc_ids: pa.Array, mean_length: float):
        self.doc_ids = doc_ids
        self.terms, ends = np.frombuffer(row["terms"], np.int64).view(np.uint64), np.frombuffer(row["ends"], np.int64)
        self.places, times = np.frombuffer(row["places"], np.int32), np.frombuffer(row["times"], np.int32)
        relative = np.frombuffer(row["lengths"], np.int64)[self.places] / mean_length
        self.parts = times * (K1 + 1) / (times + K1 * (1 - B + B * relative))
        self.sizes = np.diff(ends, prepend=0)
        self.begins = ends - self.sizes
        frequent = np.flatnonzero(self.sizes > FREQUENT * len(doc_ids))
        self.rows = np.full(len(self.terms), -1)
        self.rows[frequent] = np.arange(len(frequent))
        own = np.repeat(self.rows, self.sizes)
        self.exact = np.zeros((len(doc_ids), len(frequent)))
        self.exact[self.places[own >= 0], own[own >= 0]] = self.parts[own >= 0]
        self.matrix = np.ascontiguousarray(self.exact.T, np.float32)
        self.bounds = np.maximum.reduceat(self.matrix, np.arange(0, len(doc_ids), BLOCK_DOCUMENTS), axis=1)

    def _rare(self, owners: np.ndarray, at: np.ndarray, weights: np.ndarray, n_queries: int) -> np.ndarray:
        """Scores by rare words: a row per query, a column per document. ``owners`` ascend."""
        scores, sizes = np.zeros((n_queries, len(self.doc_ids))), self.sizes[at]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        firsts = np.searchsorted(owners, np.arange(n_queries + 1))
        query = 0
        while query < n_queries:
            stop = max(query + 1, int(np.searchsorted(upto[firsts], upto[firsts[query]] + POSTINGS_AT_ONCE, side="right")) - 1)
            own = slice(firsts[query], firsts[stop])
            n = sizes[own]
            postings = np.arange(n.sum()) + np.repeat(self.begins[at[own]] - upto[:-1][own] + upto[firsts[query]], n)
            cells = self.places[postings] + np.repeat((owners[own] - query) * len(self.doc_ids), n)
            scores[query:stop] = np.bincount(cells, self.parts[postings] * np.repeat(weights[own], n),
                                             (stop - query) * len(self.doc_ids)).reshape(stop - query, -1)
            query = stop
        return scores

    def best(self, block: dict, n_queries: int, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents that may be among the k best of a block's queries: query, place and exact score.

        ``least`` holds what each query's k-th best document scored so far. Products in single precision
        find the documents; ``slack`` is more than their relative error, as nothing in them is negative.
        """
        vocabulary = np.frombuffer(block["vocabulary"], np.uint64)
        at = np.minimum(np.searchsorted(self.terms, vocabulary), max(0, len(self.terms) - 1))
        known = self.terms[at] == vocabulary if len(self.terms) else np.zeros(len(vocabulary), bool)
        words, owners = np.frombuffer(block["words"], np.int32), np.frombuffer(block["owners"], np.int32)
        held = known[words]
        at, owners, weights = at[words[held]], owners[held].astype(np.int64), np.frombuffer(block["weights"])[held]
        rows = self.rows[at]
        rare = rows < 0
        scores = self._rare(owners[rare], at[rare], weights[rare], n_queries)
        asked = np.bincount(owners[~rare] * len(self.matrix) + rows[~rare], weights[~rare], n_queries * len(self.matrix)).reshape(n_queries, -1)
        short, slack = asked.astype(np.float32), 1 + (len(self.matrix) + 8) * 2.0 ** -23
        unset = np.flatnonzero(least == 0)
        if len(unset) and len(self.doc_ids) > k:
            least[unset] = np.partition(scores[unset], -k, axis=1)[:, -k]
        starts = np.arange(0, len(self.doc_ids), BLOCK_DOCUMENTS)
        reach = (np.maximum.reduceat(scores, starts, axis=1) + short @ self.bounds) * slack + TIE >= least[:, None]
        near = np.flatnonzero(reach.any(axis=1))
        if not len(near):
            return near, near, np.zeros(0)
        reach, short, least, upto = reach[near], short[near], least[near], scores[near].astype(np.float32)
        if reach.mean() > 0.5:
            upto += short @ self.matrix
        else:
            for start, open_ in zip(starts.tolist(), reach.T):
                if open_.any():
                    upto[open_, start:start + BLOCK_DOCUMENTS] += short[open_] @ self.matrix[:, start:start + BLOCK_DOCUMENTS]
        if len(self.doc_ids) > k:
            crowded = np.flatnonzero(np.count_nonzero(upto >= least[:, None].astype(np.float32), axis=1) > k)
            least[crowded] = np.maximum(least[crowded], np.partition(upto[crowded], -k, axis=1)[:, -k] / slack)
        query, place = np.nonzero(upto >= np.maximum((least - TIE) / slack, np.finfo(np.float32).tiny)[:, None].astype(np.float32))
        query = near[query]
        score = scores[query, place]
        for start in range(0, len(query), 1000):
            some = slice(start, start + 1000)
            score[some] += np.einsum("ij,ij->i", asked[query[some]], self.exact[place[some]])
        return query, place, score


class Best:
    """The k best documents so far of every query in a block."""

    def __init__(self, query_ids: pa.Array, k: int):
        self.query_ids, self.k, self.least, self.hits = query_ids, k, np.zeros(len(query_ids)), None

    def add(self, query: np.ndarray, doc_ids: pa.Array, score: np.ndarray) -> None:
        found = pa.table({"query": query, "doc_id": doc_ids, "score": score, "rounded": np.round(score, 9)})
        both = found if self.hits is None else pa.concat_tables([self.hits, found])
        order = pc.sort_indices(both, [("query", "ascending"), ("rounded", "descending"), ("doc_id", "ascending")], null_placement="at_start")
        owner = both["query"].to_numpy()[order.to_numpy()]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        self.hits = both.take(order.filter(pa.array(rank < self.k)))
        last = rank[rank < self.k] == self.k - 1
        self.least[self.hits["query"].to_numpy()[last]] = self.hits["score"].to_numpy()[last]

    def batches(self) -> Iterator[pa.RecordBatch]:
        if self.hits is not None:
            ids = self.query_ids.take(self.hits["query"].combine_chunks())
            yield from pa.table({"query_id": ids, "doc_id": self.hits["doc_id"], "score": self.hits["score"]}).combine_chunks().to_batches()


@contextmanager
def _one_row_per_batch(spark: SparkSession):
    """Rows of several megabytes reach Python one by one, so that a task never holds many of them."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 1)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _query_blocks(weighted: DataFrame) -> DataFrame:
    """One row per block of queries: their ids, the words they hold (sorted hashes) and each query's weights."""
    kind = weighted.schema["query_id"].dataType.simpleString()

    def pack(rows: pa.Table) -> pa.Table:
        ids = rows["query_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        owners = ids.indices.to_numpy()
        order = np.argsort(owners, kind="stable")
        vocabulary, words = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
        return pa.table({
            "query_ids": pa.array([ids.dictionary.to_pylist()], pa.list_(rows["query_id"].type)), "vocabulary": [vocabulary.tobytes()],
            "owners": [_packed(owners[order].astype(np.int32).tobytes())], "words": [_packed(words[order].astype(np.int32).tobytes())],
            "weights": [_packed(rows["weight"].to_numpy()[order].tobytes())]})

    return staged(weighted.groupBy("block").applyInArrow(
        pack, f"query_ids array<{kind}>, vocabulary binary, owners binary, words binary, weights binary"), "query-blocks")


def top_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for every query text: query_id, rank, doc_id, score.

    ``queries`` has the columns query_id and text; all its words count, repeated ones more. Equal
    scores are ordered by doc_id. Queries without a word that some document holds have no rows;
    neither have null texts. Repeated document rows are found each; repeated query rows give the
    result once. Other columns are not read.
    """
    with_kind = text_kinds(documents)
    shards = index_shards(with_kind(documents.select("doc_id", "text")))
    frequencies, n_documents, n_words = _term_statistics(shards)
    kind = queries.schema["query_id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=1_000_000):
            found = [np.unique(hashes(words(text)).view(np.int64), return_counts=True) for text in text_bytes(batch)]
            for query, block, (terms, times) in zip(batch["query_id"].to_pylist(), batch["block"].to_pylist(), found):
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(terms), batch["query_id"].type), pa.array([block] * len(terms), pa.int64()),
                                                  pa.array(terms), pa.array(times)], ["query_id", "block", "term", "times"])

    idf = F.log(1 + (n_documents - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = staged(with_kind(queries.select("query_id", F.col("text").cast("string").alias("text")).distinct()).withColumn(
        "kind", F.min("kind").over(Window.partitionBy("query_id"))), "queries")
    sizes = {row["kind"]: row["count"] for row in asked.groupBy("kind").count().collect()}
    n_blocks = {of_kind: math.ceil(size / QUERIES_AT_ONCE) for of_kind, size in sizes.items()} or {0: 1}
    blocks_of_kind = F.create_map(*(F.lit(x) for pair in n_blocks.items() for x in pair))[F.col("kind")]
    weighted = asked.select("query_id", "text", (F.pmod(F.xxhash64("query_id"), blocks_of_kind) * KINDS + F.col("kind")).alias("block")).mapInArrow(
        split, f"query_id {kind}, block long, term long, times long").join(frequencies, "term").select(
        "query_id", "block", "term", (F.col("times") * idf).alias("weight"))
    blocks = _query_blocks(weighted).coalesce(math.ceil(sum(n_blocks.values()) / BLOCKS_PER_TASK))
    groups = max(SHARD_GROUPS, HITS_OF_FEW_QUERIES // (k * max(1, sum(sizes.values()))))
    doc_kind = documents.schema["doc_id"].dataType.simpleString()
    mean_length = max(1.0, n_words / max(1, n_documents))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard, best = None, None, {}
        for batch in batches:
            for i in range(batch.num_rows):
                if batch["shard"][i].as_py() != number:
                    row = {name: batch[name][i].as_py() for name in _SHARD[1:]}
                    row |= {name: _unpacked(row[name]) for name in ("places", "times")}
                    number, shard = batch["shard"][i].as_py(), Shard(row, pa.concat_arrays([batch["doc_ids"][i].values]), mean_length)
                block = {name: _unpacked(batch[name][i].as_py()) for name in ("owners", "words", "weights")}
                block["vocabulary"] = batch["vocabulary"][i].as_py()
                at = batch["block"][i].as_py()
                if at not in best:
                    best[at] = Best(pa.concat_arrays([batch["query_ids"][i].values]), k)
                own = best[at]
                query, place, score = shard.best(block, len(own.query_ids), own.least.copy(), k)
                own.add(query, shard.doc_ids.take(pa.array(place)), score)
        for own in best.values():
            yield from own.batches()

    pairs = shards.coalesce(groups).withColumn("shard", F.monotonically_increasing_id()).crossJoin(blocks.withColumn("block", F.monotonically_increasing_id()))
    with _one_row_per_batch(documents.sparkSession):
        hits = staged(pairs.mapInArrow(search, f"query_id {kind}, doc_id {doc_kind}, score double"), "search-hits")
    order = Window.partitionBy("query_id").orderBy(F.round("score", 9).desc(), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
