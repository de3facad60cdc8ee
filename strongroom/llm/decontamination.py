"""Finds benchmark text inside training documents with a positional inverted index.

The documents are indexed once, in segments of about a million words. A segment keeps, for each
of its terms, the sorted positions at which the term occurs. Benchmark phrases are then looked up
in every segment: the positions of a phrase's rarest term give its possible starts, and each
further term, by rising frequency, keeps the starts at which it stands in its place.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from strongroom.llm.text import Numbering, chunks, hashes, text_bytes, words
from strongroom.session import staged

WINDOW_WORDS = 10
"""Length of the phrases looked up; a shorter benchmark text is one phrase."""

SLOP = 2
"""In a proximity match every word stands at most this many words from its place."""

BLOCK_BYTES = 16_000_000
"""Benchmark text looked up at once; a larger benchmark takes several passes over the index."""

_GAP = 1000  # free positions between documents, so that no phrase spans two


def index_documents(documents: DataFrame) -> DataFrame:
    """The stored index: one row per segment, with its documents, terms and postings.

    ``terms`` are sorted 64-bit hashes, ``ends`` says where the postings of each term end, and
    ``postings`` holds the differences of successive positions. A null text has no words.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(chunks(batches)):
            terms, found = Numbering(), []
            for text in text_bytes(batch):
                tokens = words(text)
                found.append(np.fromiter(map(terms.__getitem__, tokens), np.int64, len(tokens)))
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            starts = np.cumsum(sizes + _GAP) - sizes - _GAP
            token = np.concatenate(found)
            place = np.arange(len(token)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            hashed = hashes(terms)
            order = np.argsort(hashed)
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            token = rank[token]
            postings = place[np.argsort(token, kind="stable")]
            yield pa.RecordBatch.from_pylist([{
                "segment": TaskContext.get().partitionId() << 24 | number,
                "doc_ids": batch["doc_id"].to_pylist(), "starts": starts, "sizes": sizes,
                "terms": hashed[order].tobytes(),
                "ends": np.cumsum(np.bincount(token, minlength=len(order))).tobytes(),
                "postings": np.diff(postings, prepend=0).astype(np.int32).tobytes(),
            }], schema=pa.schema([("segment", pa.int64()), ("doc_ids", pa.list_(batch["doc_id"].type)),
                                  ("starts", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                                  ("terms", pa.binary()), ("ends", pa.binary()), ("postings", pa.binary())]))

    return staged(documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        index, f"segment long, doc_ids array<{kind}>, starts array<long>, sizes array<long>, "
               "terms binary, ends binary, postings binary"), "word-index")


class Phrases:
    """The distinct phrases of some benchmark items, and which items hold each."""

    def __init__(self, items: list[Row], size: int = WINDOW_WORDS):
        holders: dict[tuple, set] = {}
        for item in items:
            tokens = words((item["text"] or "").encode())
            for at in range(max(1, len(tokens) - size + 1) if tokens else 0):
                holders.setdefault(tuple(tokens[at:at + size]), set()).add(item["item_id"])
        self.holders = [sorted(ids, key=str) for ids in holders.values()]
        self.lengths = [len(phrase) for phrase in holders]
        self.terms = hashes([term for phrase in holders for term in phrase])
        self.ends = np.cumsum(self.lengths, dtype=np.int64)


def _places(places: np.ndarray, wanted: np.ndarray, slop: int) -> np.ndarray:
    """Whether a sorted list has a place within ``slop`` of each wanted one."""
    at = np.searchsorted(places, wanted - slop)
    return (at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= wanted + slop)


def _search(segment: dict, phrases: Phrases, slop: int) -> Iterator[tuple[int, int, int, bool]]:
    """(phrase number, first position, position of the rarest word, exact) of every match in one segment.

    The first position is reckoned from the rarest word, so that of a loose match can lie outside the document.
    """
    terms = np.frombuffer(segment["terms"], np.uint64)
    if not len(terms) or not phrases.lengths:
        return
    ends = np.frombuffer(segment["ends"], np.int64)
    postings = np.cumsum(np.frombuffer(segment["postings"], np.int32), dtype=np.int64)
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    present = np.logical_and.reduceat(terms[at] == phrases.terms, phrases.ends - phrases.lengths)
    begins = np.append(0, ends[:-1])
    for number in np.flatnonzero(present).tolist():
        stop = phrases.ends[number]
        own = at[stop - phrases.lengths[number]:stop]
        order = np.argsort(ends[own] - begins[own], kind="stable").tolist()
        starts = postings[begins[own[order[0]]]:ends[own[order[0]]]] - order[0]
        exact = np.ones(len(starts), bool)
        for offset in order[1:]:
            places = postings[begins[own[offset]]:ends[own[offset]]]
            near = _places(places, starts + offset, slop)
            starts, exact = starts[near], exact[near]
            if not len(starts):
                break
            exact &= _places(places, starts + offset, 0)
        yield from ((number, start, start + order[0], same) for start, same in zip(starts.tolist(), exact.tolist()))


def find_phrases(index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = SLOP) -> DataFrame:
    """Benchmark phrases in the indexed documents, overlapping matches of one item joined.

    Returns segment, place (of the document in its segment), item_id (as text), first and last
    (word numbers in the document), exact (false: words are up to ``slop`` words off).
    """
    if window + slop > _GAP:
        raise ValueError(f"phrases of more than {_GAP - slop} words are not indexed")
    spark = index.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total / BLOCK_BYTES))
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        phrases = spark.sparkContext.broadcast(Phrases(rows, window))

        def search(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segment in map(lambda i: batch.slice(i, 1).to_pylist()[0], range(batch.num_rows)):
                    starts = np.array(segment["starts"])
                    runs: list[list] = []
                    matches = []
                    for number, first, rarest, exact in _search(segment, phrases.value, slop):
                        own = bisect_right(segment["starts"], rarest) - 1
                        begin, end = segment["starts"][own], segment["starts"][own] + segment["sizes"][own]
                        last = min(first + phrases.value.lengths[number], end) - 1
                        matches += [(str(item), not exact, max(first, begin), last, item) for item in phrases.value.holders[number]]
                    matches.sort()
                    for name, loose, first, last, item in matches:
                        if runs and runs[-1][:2] == [name, loose] and first <= runs[-1][3] + 1:
                            runs[-1][3] = max(last, runs[-1][3])
                        else:
                            runs.append([name, loose, first, last, item])
                    first = np.array([run[2] for run in runs], np.int64)
                    place = np.maximum(np.searchsorted(starts, first, side="right") - 1, 0)
                    from_start = starts[place] if len(place) else first
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([segment["segment"]] * len(runs), pa.int64()), pa.array(place, pa.int64()),
                         pa.array([run[4] for run in runs], pa.string()), pa.array(first - from_start, pa.int64()),
                         pa.array(np.array([run[3] for run in runs], np.int64) - from_start, pa.int64()),
                         pa.array([not run[1] for run in runs], pa.bool_())],
                        ["segment", "place", "item_id", "first", "last", "exact"])

        part = index.select("segment", "starts", "sizes", "terms", "ends", "postings").mapInArrow(
            search, "segment long, place long, item_id string, first long, last long, exact boolean")
        found = part if found is None else found.unionByName(part)
    return found


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document is benchmark text.

    One row per document row: doc_id, n_words, n_hit (words inside an exact match), items (ids as
    text, sorted, of the items matched exactly), n_near (items with proximity matches only). Null
    and empty texts have no words and no hits, on either side; an item without an id marks words
    but is not listed. Repeated rows are judged each on its own. Other columns are not read.
    """
    index = index_documents(documents)
    spans = F.sort_array(F.collect_list(F.when(F.col("exact"), F.struct("first", "last"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
        lambda seen, span: F.struct(
            (seen["n"] + F.greatest(F.lit(0), span["last"] - F.greatest(seen["end"], span["first"] - 1))).alias("n"),
            F.greatest(seen["end"], span["last"]).alias("end")))["n"]
    hits = find_phrases(index, benchmark, window).groupBy("segment", "place").agg(
        covered.alias("n_hit"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.collect_set(F.when(~F.col("exact"), F.col("item_id"))).alias("near"))
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("place", "doc"))
    return rows.withColumn("place", F.col("place").cast("long")).join(hits, ["segment", "place"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.sizes").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.size(F.array_except("near", "items")), F.lit(0)).cast("long").alias("n_near"))
