"""Katz backoff language model of word pairs over single words.

Pairs that the training text holds keep their count, discounted by Good-Turing's estimate; what the discount frees is spread over all other words in proportion to their own
probability, with a weight per first word that makes its probabilities add up to exactly one.
Single words are discounted in the same way in favour of one class of unknown words. All totals
count one unseen case more, so that nothing has a probability of zero.

Documents are numbered once, in blocks. A block asks for the count of each of its words and pairs
once, however often it holds them: questions go as packed arrays to the range of hashes they fall
into, where all blocks' counts are added up, and the answers go back. The backoff weights follow the
same way. So the model is stored in parts, by block and range; tables of its words, pairs and
weights are made from these when they are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from strongroom.llm.text import Numbering, chunks, hashes, mixed, text_bytes
from strongroom.session import staged

DISCOUNTED = 5
"""Counts up to this one are discounted."""

BLOCK_BYTES = 6_000_000
"""Text numbered together; a longer text is a block of its own."""

RANGE_TOKENS = 2_000_000
"""Tokens of the corpus for each range of hashes that a task adds up."""

_END = b""  # stands for the end of a text and, as the word before, for its start
_SPECTRUM = DISCOUNTED + 1


class KatzModel(NamedTuple):
    """words: word, n, p; pairs: first, word, p; backoff: first, weight. All words are hashes."""

    words: DataFrame
    pairs: DataFrame
    backoff: DataFrame
    unknown: float
    train_tokens: int
    vocabulary: int
    word_shares: list[float]
    pair_shares: list[float]
    counts: DataFrame


def _packed(values: np.ndarray) -> bytes:
    """Compressed 64-bit values, bytes of the same place together, without the high places that are 0 in all; their number leads."""
    values = values.view(np.uint64)
    places = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return zstandard.compress(bytes([places]) + values.view(np.uint8).reshape(-1, 8).T[:places].tobytes(), 1)


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    data = zstandard.decompress(data)
    own = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((own.shape[1], 8), np.uint8)
    values[:, :data[0]] = own.T
    return values.view(kind).ravel()


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def number_words(documents: DataFrame) -> DataFrame:
    """The stored blocks: doc_ids, held_out, their lengths, a number per token, and the sorted word hashes.

    Tokens are the words between white space, A-Z in lower case, and one end per text. Documents
    whose crc32 of the id (as text) leaves 2 when divided by 7 are held out; null ids are not.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(chunks(batches, size=BLOCK_BYTES)):
            terms, found = Numbering(), []
            for text in text_bytes(batch):
                tokens = [*text.lower().split(), _END]
                found.append(np.fromiter(map(terms.__getitem__, tokens), np.int64, len(tokens)))
            hashed = hashes(terms)
            order = np.argsort(hashed)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            yield pa.RecordBatch.from_pylist([{
                "block": TaskContext.get().partitionId() << 32 | i, "doc_ids": batch["doc_id"].to_pylist(),
                "held_out": batch["held_out"].to_pylist(), "n_tokens": sum(map(len, found)),
                "lengths": _packed(np.fromiter(map(len, found), np.int64, len(found))),
                "tokens": _packed(rank[np.concatenate(found)]),
                "terms": _packed(np.diff(hashed[order], prepend=np.uint64(0))),
            }], schema=pa.schema([
                ("block", pa.int64()), ("doc_ids", pa.list_(batch["doc_id"].type)), ("held_out", pa.list_(pa.bool_())),
                ("n_tokens", pa.int64()), ("lengths", pa.binary()), ("tokens", pa.binary()), ("terms", pa.binary())]))

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return staged(documents.select("doc_id", held_out.alias("held_out"), F.col("text").cast("string").alias("text")).mapInArrow(
        number, f"block long, doc_ids array<{kind}>, held_out array<boolean>, n_tokens long, "
                "lengths binary, tokens binary, terms binary"), "numbered-words")


class _Block:
    """A block's distinct pairs: sorted hashes, the numbers of both words, and the pair of each token."""

    def __init__(self, row: dict):
        self.lengths, self.tokens = _unpacked(row["lengths"]), _unpacked(row["tokens"])
        self.terms = _unpacked_keys(row["terms"])
        self.held_out = np.array(row["held_out"], bool)
        before = np.roll(self.tokens, 1)  # the token before a text's first one is an end
        self.pairs, at, self.pair = np.unique(
            mixed(self.terms)[before] + self.terms[self.tokens], return_index=True, return_inverse=True)
        self.first, self.word = before[at], self.tokens[at]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _ranges(keys: np.ndarray, n_ranges: int) -> Iterator[tuple[int, slice]]:
    """The ranges that sorted hashes fall into, and where each begins and ends."""
    place = (keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(place, prepend=np.uint64(n_ranges)))
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(keys)]):
        yield int(place[start]), slice(start, stop)


def _packed_keys(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _questions(block: int, pairs: bool, keys: np.ndarray, counts: np.ndarray, n_ranges: int) -> Iterator[dict]:
    """Sorted hashes and the block's own counts, cut at the borders of the ranges."""
    for place, own in _ranges(keys, n_ranges):
        yield {"block": block, "pairs": pairs, "range": place, "counts": _packed(counts[own]), "keys": _packed_keys(keys[own])}


_QUESTION = pa.schema([("block", pa.int64()), ("pairs", pa.bool_()), ("range", pa.int64()), ("keys", pa.binary()),
                       ("counts", pa.binary())])
_ANSWER = pa.schema([("block", pa.int64()), ("pairs", pa.bool_()), ("range", pa.int64()), ("counts", pa.binary()),
                     ("summary", pa.list_(pa.int64()))])


def _add_up(questions: pa.Table) -> pa.Table:
    """Each question's counts over all blocks, doubled, plus one for the block that is to store the word or pair.

    The summary of a range: how many distinct ones occur once, twice and so on, how many at all, and how often.
    """
    keys = [_unpacked_keys(data) for data in questions["keys"].to_pylist()]
    own = np.concatenate([_unpacked(data) for data in questions["counts"].to_pylist()])
    _, at, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.zeros(len(at), np.int64)
    np.add.at(totals, place, own)
    answers = totals[place] * 2
    answers[at] += 1
    summary = [*(int((totals == n).sum()) for n in range(1, _SPECTRUM + 1)), int((totals > 0).sum()), int(totals.sum())]
    parts = np.split(answers, np.cumsum([len(part) for part in keys])[:-1])
    return pa.Table.from_arrays(
        [*(questions[name].combine_chunks() for name in ("block", "pairs", "range")),
         pa.array(list(map(_packed, parts)), pa.binary()),
         pa.array([summary, *[None] * (len(parts) - 1)], pa.list_(pa.int64()))], schema=_ANSWER)


def _shares(counts_of_counts: list[int]) -> list[float]:
    """Good-Turing's share of the counts 0, 1, ... that remains, by Katz's formula; where the counts of
    counts are too irregular for it, half a count is taken off instead. Higher counts remain whole."""
    of = [0, *counts_of_counts]
    ratio = (DISCOUNTED + 1) * of[DISCOUNTED + 1] / max(1, of[1])
    shares = [1.0] * (DISCOUNTED + 2)
    for n in range(1, DISCOUNTED + 1):
        turing = (n + 1) * of[n + 1] / (n * of[n]) if of[n] else 0.0
        kept = (turing - ratio) / (1 - ratio) if ratio < 1 else 0.0
        shares[n] = kept if 0 < kept < 1 else 1 - 0.5 / n
    return shares


def _discounted(n: np.ndarray, shares: list[float]) -> np.ndarray:
    return n * np.array(shares)[np.minimum(n, DISCOUNTED + 1)]


def _discounted_column(n: str, shares: list[float]) -> Column:
    return F.col(n) * F.element_at(F.array(*map(F.lit, shares)), F.least(F.col(n), F.lit(DISCOUNTED + 1)).cast("int") + 1)


def _n_ranges(blocks: DataFrame) -> int:
    return max(1, math.ceil((blocks.agg(F.sum("n_tokens")).first()[0] or 0) / RANGE_TOKENS))


def _answered(counts: DataFrame) -> DataFrame:
    """A row per block with its answers in the order of its hashes."""
    return counts.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pairs", "range", "counts"))).alias("answers"))


def _answers(row: dict, pairs: bool) -> tuple[np.ndarray, np.ndarray]:
    """The counts of a block's words or pairs, and which of them the block is to store."""
    both = np.concatenate([_unpacked(answer["counts"]) for answer in row["answers"] if answer["pairs"] == pairs])
    return both >> 1, both & 1 == 1


def train(blocks: DataFrame) -> KatzModel:
    """Learns the model from the documents of the blocks that are not held out."""
    n_ranges = _n_ranges(blocks)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            learned = np.repeat(~block.held_out, block.lengths)
            for pairs, keys, numbers in ((False, block.terms, block.tokens), (True, block.pairs, block.pair)):
                own = np.bincount(numbers[learned], minlength=len(keys))
                yield pa.RecordBatch.from_pylist(list(_questions(row["block"], pairs, keys, own, n_ranges)), schema=_QUESTION)

    questions = blocks.mapInArrow(ask, "block long, pairs boolean, range long, keys binary, counts binary")
    counts = staged(questions.groupBy("range", "pairs").applyInArrow(
        _add_up, "block long, pairs boolean, range long, counts binary, summary array<long>"), "word-and-pair-counts")
    sums = {row["pairs"]: list(row)[1:] for row in counts.where("summary IS NOT NULL").groupBy("pairs").agg(
        *(F.sum(F.col("summary")[i]) for i in range(_SPECTRUM + 2))).collect()}
    *word_spectrum, vocabulary, total = sums.get(False, [0] * (_SPECTRUM + 2))
    word_shares = _shares(word_spectrum)
    pair_shares = _shares(sums.get(True, [0] * (_SPECTRUM + 2))[:_SPECTRUM])
    freed = sum(n * of * (1 - word_shares[n]) for n, of in enumerate(word_spectrum, 1))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            (n, own), (n_pair, own_pair) = _answers(row, False), _answers(row, True)
            words = np.flatnonzero(own & (n > 0))
            pairs = np.flatnonzero(own_pair & (n_pair > 0))
            first, word, terms = block.first[pairs], block.word[pairs], block.terms.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(words), pa.int64()), pa.array(terms[words]), pa.array(n[words]),
                 pa.nulls(len(words), pa.int64()), pa.nulls(len(words), pa.int64())], ["first", "word", "n", "n_first", "n_word"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms[first]), pa.array(terms[word]), pa.array(n_pair[pairs]), pa.array(n[first]), pa.array(n[word])],
                ["first", "word", "n", "n_first", "n_word"])

    stored = blocks.join(_answered(counts), "block").mapInArrow(store, "first long, word long, n long, n_first long, n_word long")
    alone = float(total + 1)
    words = stored.where("first IS NULL").select("word", "n", (_discounted_column("n", word_shares) / alone).alias("p"))
    pairs = stored.where("first IS NOT NULL").withColumn("p", _discounted_column("n", pair_shares) / (F.col("n_first") + 1))
    backoff = pairs.groupBy("first").agg(
        ((1 - F.sum("p")) / (1 - F.sum(_discounted_column("n_word", word_shares) / alone))).alias("weight"))
    return KatzModel(words, pairs.select("first", "word", "p"), backoff, (1 + freed) / alone, total, vocabulary,
                     word_shares, pair_shares, counts)


def _backoff_weights(parts: DataFrame, n_ranges: int) -> DataFrame:
    """block, weights: for each range, the backoff weights that the block asks for; 1 where no stored pair begins.

    ``parts`` holds per block what the pairs that it stores take from the probability after their
    first word, by themselves (``taken``) and as single words (``alone``).
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            first, asked = _unpacked_keys(row["first"]), _unpacked_keys(row["asked"])
            taken, alone = (_unpacked(row[name], np.float64) for name in ("taken", "alone"))
            own, wanted = dict(_ranges(first, n_ranges)), dict(_ranges(asked, n_ranges))
            none = slice(0, 0)
            yield pa.RecordBatch.from_pylist([{
                "block": row["block"], "range": place, "asked": _packed_keys(asked[wanted.get(place, none)]),
                "first": _packed_keys(first[own.get(place, none)]), "taken": _packed(taken[own.get(place, none)]),
                "alone": _packed(alone[own.get(place, none)])} for place in sorted({*own, *wanted})], schema=pa.schema([
                    ("block", pa.int64()), ("range", pa.int64()), *((name, pa.binary()) for name in ("asked", "first", "taken", "alone"))]))

    def answer(questions: pa.Table) -> pa.Table:
        keys, place = np.unique(np.concatenate(list(map(_unpacked_keys, questions["first"].to_pylist()))), return_inverse=True)
        taken, alone = (np.bincount(place, np.concatenate([_unpacked(data, np.float64) for data in questions[name].to_pylist()]), len(keys))
                        for name in ("taken", "alone"))
        weights, keys = np.append((1 - taken) / (1 - alone), 1.0), np.append(keys, np.uint64(2 ** 64 - 1))
        found = []
        for asked in map(_unpacked_keys, questions["asked"].to_pylist()):
            at = np.searchsorted(keys, asked)
            found.append(_packed(np.where(keys[at] == asked, weights[at], 1.0)))
        return pa.Table.from_arrays([questions["block"], questions["range"], pa.array(found, pa.binary())], ["block", "range", "weights"])

    asked = parts.select("block", "asked", "first", "taken", "alone").mapInArrow(
        ask, "block long, range long, asked binary, first binary, taken binary, alone binary")
    return asked.groupBy("range").applyInArrow(answer, "block long, range long, weights binary").groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("range", "weights"))).alias("weights"))


def score_documents(documents: DataFrame) -> DataFrame:
    """Trains on the documents that are not held out and scores all of them.

    One row per document row: doc_id, held_out, n_tokens, n_known (tokens that training holds),
    train_tokens, base_score (log10 probability by single words with one added to each count),
    score (by the model). A null text is empty and consists of its end. Repeated rows all count
    in training and get the same scores. Other columns are not read.
    """
    blocks = number_words(documents)
    model = train(blocks)
    kind = documents.schema["doc_id"].dataType.simpleString()
    unknown, total, vocabulary, word_shares, pair_shares = (
        model.unknown, model.train_tokens, model.vocabulary, model.word_shares, model.pair_shares)

    doc_id = to_arrow_type(documents.schema["doc_id"].dataType)

    numbers = ("lengths", "n_known", "base_score", "score", "texts", "askers", "asked", "first", "taken", "alone")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores blocks but for the weights, and tells which weights each text still needs."""
        for row in _rows(batches):
            block = _Block(row)
            n, (n_pair, own_pair) = _answers(row, False)[0], _answers(row, True)
            alone = np.where(n > 0, _discounted(n, word_shares) / (total + 1), unknown)
            after = _discounted(n_pair, pair_shares) / (n[block.first] + 1)
            starts = np.cumsum(block.lengths) - block.lengths
            backs_off = n_pair[block.pair] == 0
            texts = np.repeat(np.arange(len(starts)), block.lengths)[backs_off]
            asked, askers = np.unique(block.first[block.pair[backs_off]], return_inverse=True)
            pairs = np.flatnonzero(own_pair & (n_pair > 0))
            first = np.unique(block.first[pairs])
            values = (
                block.lengths, np.add.reduceat((n > 0).astype(np.int64)[block.tokens], starts),
                np.add.reduceat(np.log10((n + 1) / (total + vocabulary + 1))[block.tokens], starts),
                np.add.reduceat(np.log10(np.where(n_pair > 0, after, alone[block.word]))[block.pair], starts), texts, askers,
                np.diff(block.terms[asked], prepend=np.uint64(0)), np.diff(block.terms[first], prepend=np.uint64(0)),
                np.bincount(block.first[pairs], after[pairs], len(n))[first], np.bincount(block.first[pairs], alone[block.word[pairs]], len(n))[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"]]), pa.array([row["doc_ids"]], pa.list_(doc_id)), pa.array([row["held_out"]], pa.list_(pa.bool_())),
                 *(pa.array([_packed(column)], pa.binary()) for column in values)], ["block", "doc_ids", "held_out", *numbers])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            lengths, n_known, texts, askers = (_unpacked(row[name]) for name in ("lengths", "n_known", "texts", "askers"))
            weights = np.concatenate([np.zeros(0), *(_unpacked(part["weights"], np.float64) for part in row["weights"] or ())])
            backed_off = np.bincount(texts, np.log10(weights)[askers], len(lengths))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], doc_id), pa.array(row["held_out"], pa.bool_()), pa.array(lengths), pa.array(n_known),
                 pa.array(np.full(len(lengths), total, np.int64)), pa.array(_unpacked(row["base_score"], np.float64)),
                 pa.array(_unpacked(row["score"], np.float64) + backed_off)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    parts = staged(blocks.join(_answered(model.counts), "block").mapInArrow(
        score, f"block long, doc_ids array<{kind}>, held_out array<boolean>, " + ", ".join(f"{name} binary" for name in numbers)), "scored-blocks")
    return parts.drop("asked", "first", "taken", "alone").join(_backoff_weights(parts, _n_ranges(blocks)), "block", "left").mapInArrow(
        finish, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
