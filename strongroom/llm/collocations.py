"""Phrases whose words occur together far more often than their parts suggest.

Phrases are counted by weighted acyclic automata: arcs carry words, a path of one to three arcs is
a phrase and its weight says how often it occurs. A task builds one automaton per chunk of text,
from the chunk's phrases in sorted order, and cuts it by ranges of the phrases' first two words.
The parts of one range are united, adding up weights, and a prefix weighs as much as all paths
through it. Looking up the parts of a phrase composes automata: a join on the shared words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.text import chunks, hashes, mixed, text_bytes
from strongroom.session import staged

LEAST_COUNT = 10
"""A phrase must occur this often in its language."""

COVERED_PERCENT = 50
"""A phrase goes when a longer one accounts for this share of its occurrences."""

CHUNK_BYTES = 24_000_000
UNITED_AT_ONCE = 4_000_000
"""Paths that gather before they are united with those of the range so far."""

_BREAK = b"."
_PIECES = bytes(c + 32 if 65 <= c <= 90 else 46 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c for c in range(256))
"""Lower-cases A-Z, turns every mark or line end that separates pieces into a full stop and tabs into spaces."""


def _word_numbers(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """All words as numbers from 1, with 0 between pieces, and the distinct words in order."""
    text = _BREAK.join([b"", *texts, b"", b""]).translate(_PIECES).replace(_BREAK, b" . ").strip()
    found = pc.split_pattern(pa.array([text], pa.large_string()), " ").flatten().dictionary_encode()
    known = found.dictionary
    order = pc.array_sort_indices(known)
    order = order.filter(pc.invert(pc.is_in(known, pa.array(["", "."], pa.large_string()))).take(order))
    number = np.zeros(len(known), np.int64)
    number[order.to_numpy()] = np.arange(1, len(order) + 1)
    indices = found.indices.to_numpy()
    return number[indices[indices != pc.index(known, pa.scalar("", pa.large_string())).as_py()]], known.take(order).cast(pa.string())


def _united(paths: np.ndarray) -> np.ndarray:
    """Distinct paths in sorted order, with their weights added up.

    A path is a column of three word numbers, 0 for none, and a weight.
    """
    bits = int(paths[:3].max(initial=0)).bit_length()
    if 3 * bits < 64:
        key = (paths[0] << 2 * bits) | (paths[1] << bits) | paths[2]
        order = np.argsort(key)
        new = np.diff(key[order], prepend=-1) != 0
    else:
        order = np.lexsort(paths[2::-1])
        new = (np.diff(paths[:3, order], axis=1, prepend=-1) != 0).any(axis=0)
    starts = np.flatnonzero(new)
    united = paths[:, order[starts]]
    if len(starts):
        united[3] = np.add.reduceat(paths[3, order], starts)
    return united


def _chunk_automaton(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Paths of all single words, and of each word with the one or two that follow it in its piece."""
    t, words = _word_numbers(texts)
    single = np.bincount(t, minlength=len(words) + 1)[1:]
    first, second, third = t[:-2], t[1:-1], np.where(t[1:-1] > 0, t[2:], 0)
    inside = (first > 0) & (second > 0)
    followed = np.stack([first[inside], second[inside], third[inside], np.ones(inside.sum(), np.int64)])
    alone = np.zeros((4, len(single)), np.int64)
    alone[0], alone[3] = np.arange(1, len(single) + 1), single
    return np.concatenate([alone, _united(followed)], axis=1), words


def _packed(paths: np.ndarray) -> bytes:
    """Paths in little space: first all lowest bytes of a row, then the next ones."""
    planes = np.ascontiguousarray(paths, np.int32).view(np.uint8).reshape(4, -1, 4).transpose(0, 2, 1)
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, 4, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int32)[:, :, 0].astype(np.int64)


def _cut(paths: np.ndarray, words: pa.Array, n_ranges: int) -> pa.RecordBatch:
    """One row per range of the first two words: the automaton's part there and the words that it uses."""
    seeds = np.append(np.uint64(0), hashes(words.cast(pa.binary()).to_pylist()))
    ranges = (mixed(seeds[paths[0]] + mixed(seeds[paths[1]])) % np.uint64(n_ranges)).astype(np.uint16)
    order = np.argsort(ranges, kind="stable")
    ends = np.cumsum(np.bincount(ranges, minlength=n_ranges))
    local, places, labels, parts = np.zeros(len(words) + 1, np.int64), [], [], []
    for place, (start, end) in enumerate(zip(np.append(0, ends), ends)):
        if start < end:
            part = paths[:, order[start:end]]
            used = np.unique(part[:3])
            used = used[used > 0]
            local[used] = np.arange(1, len(used) + 1)
            part[:3] = local[part[:3]]
            places.append(place)
            labels.append(words.take(pa.array(used - 1)))
            parts.append(_packed(part))
    listed = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, labels)]), pa.int32()), pa.concat_arrays([words[:0], *labels]))
    texts = [zstandard.compress(text.as_py().encode(), 1) for text in pc.binary_join(listed, " ")]
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(texts, pa.binary()), pa.array(parts, pa.binary())],
                                      ["prefix_range", "words", "paths"])


class _Union:
    """Automata united one after the other."""

    def __init__(self):
        self.words, self.paths, self.n_words, self.n_paths = [pa.array([], pa.string())], [np.zeros((4, 0), np.int64)], 0, 0

    def add(self, words: bytes, packed: bytes) -> None:
        words = pc.split_pattern(pa.array([zstandard.decompress(words).decode()], pa.string()), " ").flatten()
        paths = _unpacked(packed)
        paths[:3] += np.where(paths[:3] > 0, self.n_words, 0)
        self.words.append(words)
        self.paths.append(paths)
        self.n_words, self.n_paths = self.n_words + len(words), self.n_paths + paths.shape[1]
        if self.n_paths > UNITED_AT_ONCE:
            self.settle()
            self.n_paths = 0

    def settle(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words and the paths of the union."""
        coded = pa.concat_arrays(self.words).dictionary_encode()
        paths = np.concatenate(self.paths, axis=1)
        paths[:3] = np.append(0, coded.indices.to_numpy() + 1)[paths[:3]]
        self.words, self.paths, self.n_words = [coded.dictionary], [_united(paths)], len(coded.dictionary)
        return self.words[0], self.paths[0]


def count_phrases(documents: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of one to three words per language that occur ``least`` times or more.

    Rows without a first word hold numbers of words that add up to all words of the language.
    """
    n_ranges = min(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 << 16)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=CHUNK_BYTES):
            for lang in pc.unique(batch["lang"]).to_pylist():
                parts = _cut(*_chunk_automaton(text_bytes(batch.filter(pc.equal(batch["lang"], lang)))), n_ranges)
                yield parts.add_column(0, "lang", pa.array([lang] * parts.num_rows, pa.string()))

    def unite(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        union = _Union()
        for batch in batches:
            for words, packed in zip(batch["words"], batch["paths"]):
                union.add(words.as_py(), packed.as_py())
        words, paths = union.settle()
        alone, followed = paths[:, paths[1] == 0], paths[:, paths[1] > 0]
        pairs = _united(followed * np.array([[1], [1], [0], [1]]))
        total = np.array([[0], [0], [0], [alone[3].sum()]])
        found = np.concatenate([total, *(some[:, some[3] >= least] for some in (alone, pairs, followed[:, followed[2] > 0]))], axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()] * found.shape[1], pa.string()),
             *(words.take(pa.array(label - 1, mask=label == 0)) for label in found[:3]), pa.array(found[3])],
            ["lang", "first", "second", "third", "n"])

    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(build, "lang string, prefix_range int, words binary, paths binary").groupBy(
        "lang", "prefix_range").applyInArrow(unite, "lang string, first string, second string, third string, n long")


def _score(left: Column, right: Column) -> Column:
    """Millionths of a * a / (left * right), rounded down; exact for counts of up to 13 digits."""
    a, left, right = (column.cast("decimal(13,0)") for column in (F.col("a"), left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(documents: DataFrame, best: int, least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The ``best`` phrases of two or three words in every language: lang, rank, phrase, a, l, r, n, score.

    A-Z are lower-cased. Marks ``.,;:!?`` and line ends separate pieces, spaces and tabs separate
    words; phrases lie within a piece. A phrase counts ``a`` times and is cut in two where that
    gives the lowest score a * a / (l * r), with l and r the counts of its parts; of equal cuts the
    first. A phrase goes when a longer one that is frequent too accounts for ``covered_percent`` of
    its occurrences. ``n`` is the number of words of the language. Ties in the score go to the more
    frequent phrase, then to the first in byte order.

    A language of null is ``und``. Texts of null or without words add nothing, repeated documents
    count each time, and other columns are ignored. An empty table gives no rows.
    """
    phrases = staged(count_phrases(documents, least), "phrases")
    words = phrases.where("first IS NOT NULL AND second IS NULL").select("lang", F.col("first").alias("word"), "n")
    pairs = phrases.where("second IS NOT NULL AND third IS NULL").drop("third")
    triples = phrases.where("third IS NOT NULL").withColumnRenamed("n", "a")
    left = pairs.select("lang", "first", "second", F.col("n").alias("n_start"))
    right = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("n_end"))
    triples = staged(triples.join(left, ["lang", "first", "second"]).join(right, ["lang", "second", "third"]), "phrases-of-three")
    inside = triples.select("lang", "a", F.explode(F.array(
        F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"))
    longer = inside.groupBy("lang", "pair.first", "pair.second").agg(F.max("a").alias("longest"))
    kept = pairs.withColumnRenamed("n", "a").join(longer, ["lang", "first", "second"], "left").where(
        F.coalesce(100 * F.col("longest") < covered_percent * F.col("a"), F.lit(True)))
    candidates = kept.select("lang", "first", F.col("second").alias("last"), F.concat_ws(" ", "first", "second").alias("phrase"),
                             "a", F.lit(None).cast("long").alias("n_start"), F.lit(None).cast("long").alias("n_end")).unionByName(
        triples.select("lang", "first", F.col("third").alias("last"), F.concat_ws(" ", "first", "second", "third").alias("phrase"),
                       "a", "n_start", "n_end"))
    scored = candidates.join(words.select("lang", F.col("word").alias("first"), F.col("n").alias("n_first")), ["lang", "first"]).join(
        words.select("lang", F.col("word").alias("last"), F.col("n").alias("n_last")), ["lang", "last"]).select(
        "lang", "phrase", "a", F.array_compact(F.array(
            F.struct(_score(F.col("n_first"), F.coalesce("n_end", "n_last")).alias("score"), F.lit(1).alias("cut"),
                     F.col("n_first").alias("l"), F.coalesce("n_end", "n_last").alias("r")),
            F.when(F.col("n_start").isNotNull(), F.struct(
                _score(F.col("n_start"), F.col("n_last")).alias("score"), F.lit(2).alias("cut"), F.col("n_start").alias("l"), F.col("n_last").alias("r")))
        )).alias("cuts")).select("lang", "phrase", "a", F.array_min("cuts").alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    sizes = phrases.where("first IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
