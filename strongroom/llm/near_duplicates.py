"""Near-duplicate documents by DartMinHash signatures, bands and an exact check.

A document is the weighted set of its five-word shingles, the weight being how often a shingle
occurs. Every unit of weight of an element is a region at which hashed darts are thrown, each with
a time and a coordinate; a document sees the darts that hit its own regions and keeps the earliest
per coordinate. Two documents agree in a coordinate with the probability of their weighted Jaccard
similarity. The time up to which darts are looked at shrinks with the total weight, so long
documents cost hardly more darts than short ones.

Documents that agree in all coordinates of a band meet in a bucket. Everyone there is compared
with the bucket's most central text. Texts of one bucket that this leaves unconnected are
compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.text import Numbering, chunks, hashes, mixed, text_bytes, words
from strongroom.operators.identity import connected_components
from strongroom.session import staged

SHINGLE_WORDS = 5
SIMILARITY = 0.8
"""Least weighted Jaccard similarity of a link."""

BANDS, BAND_ROWS = 24, 4
"""At the least similarity, 1 pair in 300,000 shares no band."""

SMALL_BUCKET, BLOCK_TEXTS = 32, 500
"""Buckets above the first size are compared in blocks of the second."""

_COORDINATES = BANDS * BAND_ROWS
_DARTS = _COORDINATES * (math.log(_COORDINATES) + 3)  # expected per document; seldom leaves a coordinate empty


def _regions(numbers: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """One hash for each unit of weight of each shingle: the k-th occurrence is the k-th unit."""
    own = hashed[numbers]
    n = max(1, len(own) - SHINGLE_WORDS + 1)
    shingles = np.zeros(n, np.uint64)
    for offset in range(min(SHINGLE_WORDS, len(own))):
        shingles = mixed(shingles + own[offset:offset + n])
    shingles, weights = np.unique(shingles, return_counts=True)
    unit = np.arange(n) - np.repeat(np.cumsum(weights) - weights, weights)
    return mixed(np.repeat(shingles, weights) + unit.astype(np.uint64))


def _all_regions(texts: list[list[bytes]]) -> list[np.ndarray]:
    terms = Numbering()
    found = [np.fromiter(map(terms.__getitem__, text), np.int64, len(text)) for text in texts]
    hashed = hashes(terms)
    return [_regions(numbers, hashed) if len(numbers) else np.zeros(0, np.uint64) for numbers in found]


def dart_signatures(documents: list[np.ndarray], darts: float = _DARTS) -> np.ndarray:
    """The earliest dart's time per document (none of them empty) and coordinate."""
    sizes = np.fromiter(map(len, documents), np.int64, len(documents))
    until = darts / sizes
    earliest = np.full(len(documents) * _COORDINATES, np.inf)
    region, owner = np.concatenate(documents), np.repeat(np.arange(len(documents)), sizes)
    time = np.zeros(len(region))
    while len(region):
        region = mixed(region)
        time = time - np.log(((region >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
        seen = time < until[owner]
        region, owner, time = region[seen], owner[seen], time[seen]
        coordinate = (mixed(region ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(_COORDINATES)).astype(np.int64)
        np.minimum.at(earliest, owner * _COORDINATES + coordinate, time)
    earliest = earliest.reshape(-1, _COORDINATES)
    short = np.flatnonzero(np.isinf(earliest).any(axis=1))
    if len(short):
        earliest[short] = dart_signatures([documents[i] for i in short], 2 * darts)
    return earliest


def _bands(signatures: np.ndarray) -> np.ndarray:
    """A hash per band, different between bands."""
    rows = signatures.view(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(rows), 1))
    for k in range(BAND_ROWS):
        out = mixed(out + rows[:, :, k])
    return out.view(np.int64)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """doc_id, version (hash of the text as it is), text_id (hash of its words), bands.

    Texts without words have a text_id by all their characters and no bands, null has neither.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=3_000_000):
            raw = text_bytes(batch)
            texts = [words(text) for text in raw]
            filled = [i for i, text in enumerate(texts) if text]
            bands: list = [None] * len(texts)
            if filled:
                regions = _all_regions([texts[i] for i in filled])
                for i, own in zip(filled, _bands(dart_signatures(regions))):
                    bands[i] = own
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["version"],
                 pa.array([xxhash.xxh3_128_hexdigest(b" ".join(text) or whole) if known else None
                           for text, whole, known in zip(texts, raw, batch["text"].is_valid().to_pylist())], pa.string()),
                 pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "version", "text_id", "bands"])

    return staged(documents.select("doc_id", F.xxhash64("text").alias("version"), F.col("text").cast("string").alias("text"))
                  .mapInArrow(sketch, f"doc_id {kind}, version long, text_id string, bands array<long>"), "sketches")


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two region sets reach the least similarity."""
    most, least = max(len(a), len(b)), min(len(a), len(b))
    if least < SIMILARITY * most:
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common >= SIMILARITY * (most + least - common)


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (src, dst) of text ids whose texts reach the least similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "a"):
            both = _all_regions([words(text) for side in "ab" for text in text_bytes(batch, side)])
            alike = list(map(_alike, both, both[batch.num_rows:]))
            yield batch.select(["src", "dst"]).filter(pa.array(alike, pa.bool_()))

    a = texts.select(F.col("text_id").alias("src"), F.col("text").alias("a"))
    b = texts.select(F.col("text_id").alias("dst"), F.col("text").alias("b"))
    return pairs.join(a, "src").join(b, "dst").select("src", "dst", "a", "b").mapInArrow(compare, "src string, dst string")


def _links_between_groups(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (src, dst) between texts that share a bucket but not yet a group.

    The pairs of small buckets are listed and compared. Larger buckets are cut into blocks, and a
    task compares the texts of two blocks and lists only the links.
    """
    placed = staged(placed, "placed")
    open_buckets = placed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low != high").select("bucket", "n")
    apart = placed.join(open_buckets, "bucket")
    small = apart.where(F.col("n") <= SMALL_BUCKET).select("bucket", "text_id", "component")
    listed = small.alias("a").join(small.alias("b"), "bucket").where("a.component < b.component").select(
        F.col("a.text_id").alias("src"), F.col("b.text_id").alias("dst")).distinct()

    n_blocks = F.ceil(F.col("n") / BLOCK_TEXTS)
    large = apart.where(F.col("n") > SMALL_BUCKET).withColumn("block", F.pmod(F.xxhash64("text_id"), n_blocks)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))).select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "text_id", "component", "bands").join(texts, "text_id")

    def compare(members: pa.Table) -> pa.Table:
        names, groups = (np.array(members[name].to_pylist()) for name in ("text_id", "component"))
        bands, bucket = np.array(members["bands"].to_pylist()), members["bucket"][0].as_py()
        regions = _all_regions([words(text.encode()) for text in members["text"].to_pylist()])
        links = []
        for i in range(len(names) - 1):
            first_shared = bands[i][(bands[i + 1:] == bands[i]).argmax(axis=1)]
            for k in (i + 1 + np.flatnonzero((first_shared == bucket) & (groups[i + 1:] != groups[i]))).tolist():
                if _alike(regions[i], regions[k]):
                    links.append({"src": str(names[i]), "dst": str(names[k])})
        return pa.Table.from_pylist(links, schema=pa.schema([("src", pa.string()), ("dst", pa.string())]))

    return _similar(listed, texts).unionByName(
        large.groupBy("bucket", "low", "high").applyInArrow(compare, "src string, dst string"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document row: doc_id, class_id (the smallest doc_id of its group).

    Groups are the connected components of all links. Texts of the same words are one text,
    and so are equal texts without words. A null text is alone in its group; a text of fewer than
    five words is like no other. Rows with a null id belong to groups but never name one, unless all ids are null.
    Other columns are not read.
    """
    sketches = sketch_documents(documents)
    distinct = sketches.where("text_id IS NOT NULL").groupBy("text_id").agg(
        F.min(F.struct("doc_id", "version")).alias("row"), F.min("bands").alias("bands"))
    members = staged(distinct.select("text_id", F.explode("bands").alias("bucket")), "buckets")
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = staged(members.join(sizes, "bucket"), "crowded-buckets")
    central = crowded.groupBy("text_id").agg(F.sum("n").alias("neighbours"))
    ranked = crowded.join(central, "text_id")
    leaders = ranked.groupBy("bucket").agg(F.max(F.struct("neighbours", "text_id"))["text_id"].alias("dst"))
    wanted = crowded.select("text_id").distinct().join(distinct, "text_id")
    shared = staged(crowded.join(leaders, "bucket").select("bucket", "text_id", "dst"), "shared-buckets")
    texts = staged(
        documents.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("version")).join(
            wanted, F.col("doc_id").eqNullSafe(F.col("row.doc_id")) & (F.col("version") == F.col("row.version"))
        ).select("text_id", "text").dropDuplicates(["text_id"]), "compared-texts")

    nodes = shared.select("text_id").distinct()
    pairs = shared.where("text_id != dst").select(F.col("text_id").alias("src"), "dst")
    links = staged(_similar(pairs.distinct(), texts), "links")
    groups = connected_components(nodes, links, "text_id")
    known = groups.join(distinct.select("text_id", "bands"), "text_id")
    more = _links_between_groups(shared.select("bucket", "text_id").join(known, "text_id"), texts)
    links = links.unionByName(staged(more, "links"))
    groups = connected_components(nodes, links, "text_id")

    grouped = sketches.join(groups, "text_id", "left").select(
        "doc_id", F.coalesce("component", "text_id").alias("component"))
    classes = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return grouped.join(classes, "component", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
