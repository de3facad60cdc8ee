"""Removes passages that repeat across documents, wherever in a line they begin and end.

Two kinds of windows are hashed: every three consecutive lines, and runs of 32 words. Runs begin
at places chosen by the words around them (winnowing), so that equal passages of over 50 words
have a run in common whatever stands before and after them and however they are broken into lines.
Long lines also have a run at either end, so that repeated ones go whole.

Of the places where the same window stands, the first (by document id, then position) is kept; the
words of all later ones are removed. Blank lines do not count as lines but go with a passage
around them. Only words and line ends are compared, not the width of the space between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.text import chunks, mixed, text_bytes

WINDOW_LINES = 3

PASSAGE_WORDS = 51
"""Repeated passages of at least so many words are always found."""

RUN_WORDS = 32
"""Shorter ones stay, unless they are three whole lines."""

CHUNK_BYTES = 3_000_000

_STEP = PASSAGE_WORDS - RUN_WORDS + 1  # of so many neighbouring runs, the one with the lowest hash is taken
_BASE = 0x9E3779B97F4A7C15
_BYTES = mixed(np.arange(256, dtype=np.uint64))
_BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\f"))
_WORD = re.compile(rb"\s*\S+")


def _stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each stretch of the values, from the sums of a polynomial up to each value."""
    sums = np.append(np.uint64(0), np.cumsum(values * np.cumprod(np.full(len(values), _BASE, np.uint64))))
    back = np.cumprod(np.full(len(sums), pow(_BASE, -1, 1 << 64), np.uint64))
    return mixed((sums[ends] - sums[starts]) * back[starts])


def _extreme(values: np.ndarray, of: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every ``_STEP`` neighbours."""
    n = 1
    while 2 * n <= _STEP:
        values, n = of(values[:-n], values[n:]), 2 * n
    return of(values[:len(values) - _STEP + n], values[_STEP - n:])


def _find(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the texts: hash, number of the text, numbers of the first and last word in it."""
    data = np.frombuffer(b"".join(text + b"\n" for text in texts), np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[data], prepend=True))
    starts, n = edges[::2], len(edges) // 2
    hashed = _stretches(_BYTES[data], starts, edges[1::2])
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    begin = np.searchsorted(starts, np.cumsum(sizes) - sizes)
    owner = np.repeat(np.arange(len(texts)), np.diff(begin, append=n))

    ends = np.unique(np.searchsorted(starts, np.flatnonzero(data == 10)))
    ends = ends[ends > 0]
    lines = np.append(0, ends[:-1])[:len(ends)]  # the first word of each line
    sizes = (ends - lines).astype(np.uint64)
    i = np.arange(max(0, len(lines) - WINDOW_LINES + 1))
    i = i[owner[lines[i]] == owner[lines[i + WINDOW_LINES - 1]]]
    first, last = lines[i], ends[i + WINDOW_LINES - 1] - 1
    keys = _stretches(hashed, first, last + 1)
    for k in range(WINDOW_LINES - 1):
        keys = mixed(keys + sizes[i + k])

    if n >= PASSAGE_WORDS:
        at = np.arange(n - RUN_WORDS + 1)
        runs = _stretches(hashed, at, at + RUN_WORDS)
        whole = owner[PASSAGE_WORDS - 1:] == owner[:n - PASSAGE_WORDS + 1]
        lowest = np.where(whole, _extreme(runs, np.minimum), np.uint64(0))
        chosen = _extreme(np.pad(lowest, _STEP - 1), np.maximum) == runs
        long = sizes >= PASSAGE_WORDS
        chosen[lines[long]] = True
        chosen[ends[long] - RUN_WORDS] = True
        at = np.flatnonzero(chosen)
        keys, first, last = (np.concatenate(both) for both in ((keys, runs[at]), (first, at), (last, at + RUN_WORDS - 1)))
    owner = owner[first]
    return keys, owner, first - begin[owner], last - begin[owner]


def _places(batch: pa.RecordBatch) -> np.ndarray:
    """Place of every document in the order of id and version, the same for equal ones."""
    ids = pa.Table.from_batches([batch.select(["doc_id", "version"])]).combine_chunks()
    order = pc.sort_indices(ids, [("doc_id", "ascending"), ("version", "ascending")], null_placement="at_start")
    numbers = np.stack([ids[name].combine_chunks().dictionary_encode("encode").indices.take(order).to_numpy() for name in ids.column_names])
    places = np.empty(len(order), np.int64)
    places[order.to_numpy()] = np.cumsum((np.diff(numbers, prepend=-1) != 0).any(axis=0))
    return places


def _windows(documents: DataFrame) -> DataFrame:
    """One row per window: hash, doc_id, version, words (the first one's number << 32 | the last one's) and ``repeats``.

    ``repeats`` tells that another document of the same chunk comes first, which settles the matter.
    So a window that very many documents share has few rows whose first place is yet to be found.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=CHUNK_BYTES):
            keys, owner, first, last = _find(text_bytes(batch))
            words, places = first << 32 | last, _places(batch)[owner]
            order = np.lexsort((words, places, keys))
            starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
            repeats = np.empty(len(keys), bool)
            repeats[order] = places[order] != np.repeat(places[order[starts]], np.diff(np.append(starts, len(keys))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch["doc_id"].take(pa.array(owner)), batch["version"].take(pa.array(owner)),
                 pa.array(words), pa.array(repeats)], ["window", "doc_id", "version", "words", "repeats"])

    return documents.select("doc_id", F.xxhash64("text").alias("version"), F.col("text").cast("string").alias("text")).mapInArrow(
        find, f"window long, doc_id {kind}, version long, words long, repeats boolean")


def _without(text: bytes | None, repeats: list | None) -> tuple[bytes, int] | None:
    """The text without the given ranges of words, and how many lines that removes or shortens."""
    if text is None:
        return None
    n = len(text.split())
    cut, inside = bytearray(n + 1), bytearray(n + 1)  # inside: what stands before the word goes too
    for first, last in repeats:
        cut[first:last + 1] = b"\1" * (last + 1 - first)
        inside[first + 1:last + 1] = b"\1" * (last - first)
    kept, n_changed, at = [], 0, 0
    for line in text.split(b"\n"):
        words = _WORD.findall(line)
        gone = cut[at:at + len(words)]
        if 1 in gone or not words and inside[at]:
            n_changed += 1
            if 0 in gone:
                rest = b"".join(word for word, is_gone in zip(words, gone) if not is_gone)
                kept.append(rest.lstrip() if gone[0] else rest)
        else:
            kept.append(line)
        at += len(words)
    return b"\n".join(kept), n_changed


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages removed from ``text``, and ``n_removed_lines``.

    Every row and column stays; a text without repeats stays as it is, one that repeats earlier
    documents completely becomes empty, and null stays null. Of a passage that begins or ends
    inside a line, up to 19 words may stay at that end. A later window that overlaps the first one
    loses only the words beyond it. ``n_removed_lines`` counts the lines removed or shortened. Rows
    with the same id and text count as one document. A column named ``n_removed_lines`` in the
    input is replaced.
    """
    settled = F.when(F.col("repeats"), F.xxhash64("doc_id", "version", "words"))  # apart from the windows yet to be compared
    order = Window.partitionBy("window", settled).orderBy("doc_id", "version", "words")
    windows = _windows(documents).withColumn("kept", F.first(F.struct("doc_id", "version", "words")).over(order))
    same_document = ~F.col("repeats") & F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("version") == F.col("kept.version"))
    first, last = (lambda words: F.shiftright(words, 32)), (lambda words: F.col(words).bitwiseAND(F.lit((1 << 32) - 1)))
    cuts = windows.where(~same_document | (F.col("words") > F.col("kept.words"))).select(
        "doc_id", "version", F.struct(
            F.when(same_document, F.greatest(first("words"), last("kept.words") + 1)).otherwise(first("words")).alias("first"),
            last("words").alias("last")).alias("repeat")
    ).groupBy("doc_id", "version").agg(F.collect_set("repeat").alias("repeats"))

    joined = documents.select(F.struct("*").alias("d")).join(
        cuts.select(F.struct("*").alias("c")),
        F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.version")), "left")
    cut = F.col("c.version").isNotNull()
    without = F.udf(_without, "text binary, n long", useArrow=True)
    columns = [F.when(cut, F.col("rest.text").cast("string")).otherwise(F.col("d.text")).alias("text") if name == "text"
               else F.col("d")[name].alias(name) for name in documents.columns if name != "n_removed_lines"]
    return joined.withColumn("rest", without(F.when(cut, F.col("d.text").cast("binary")), F.col("c.repeats"))).select(
        *columns, F.coalesce("rest.n", F.lit(0).cast("long")).alias("n_removed_lines"))
