"""Byte-level BPE encoding and decoding with a published rank file.

A text is split by a pattern and every piece is merged on its own: always the adjacent pair with
the lowest rank, the leftmost first. Distinct pieces of a batch are merged side by side. Each has
a segment tree over its byte positions whose nodes keep the smallest (pair rank, position) below
them, so the root names the next merge, and a merge updates three leaves and their ancestors.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.text import Numbering, chunks

WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
"""How texts are cut into pieces before merging; white space is Unicode's White_Space."""

_NO_PAIR = np.int64(1 << 62)
_TREE_CELLS = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes texts into token ids (the ranks of a vocabulary that holds every single byte)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 24 | right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, as unsigned 32-bit integers."""
        split = regex.compile(self.pattern).findall
        numbers = Numbering()
        found = [np.fromiter(map(numbers.__getitem__, split(text)), np.int64) for text in texts]
        ids, starts, sizes = self._encode_pieces([piece.encode() for piece in numbers])
        out = []
        for pieces in found:
            n = sizes[pieces]
            ends = np.cumsum(n)
            total = int(ends[-1]) if len(ends) else 0
            out.append(ids[np.arange(total) + np.repeat(starts[pieces] - ends + n, n)])
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and where each piece's ids start and how many it has."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        sizes = np.ones(len(pieces), np.int64)
        starts = np.arange(len(pieces))
        parts, filled = [whole], len(pieces)
        by_width: dict[int, list[int]] = {}
        for i in np.flatnonzero(whole < 0).tolist():
            by_width.setdefault(1 << (len(pieces[i]) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            step = max(1, _TREE_CELLS // width)
            for at in range(0, len(members), step):
                some = members[at:at + step]
                ids, counts = self._merge([pieces[i] for i in some], width)
                sizes[some] = counts
                starts[some] = filled + np.cumsum(counts) - counts
                parts.append(ids)
                filled += len(ids)
        return np.concatenate(parts).astype("<u4"), starts, sizes

    def _pairs(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Tree leaves of token pairs: rank, then position; a token below 0 is no token."""
        key = left << 24 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_ranks[at] << 32 | position, _NO_PAIR)

    def _merge(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Merges pieces of up to ``width`` (a power of two) bytes; ids and their number by piece.

        Rows of the flat arrays: ``width`` positions and one more that stands for both ends.
        """
        n, row = len(pieces), width + 1
        tokens = np.full((n, row), -1, np.int64)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        place = np.arange(width)
        tokens[:, :width] = np.where(place < lengths[:, None], self.byte_ids[raw], -1)
        following = np.tile(np.append(place + 1, width), (n, 1))
        previous = np.tile(np.append(np.append(width, place[:-1]), width), (n, 1))
        tree = np.full((n, 2 * width), _NO_PAIR)
        tree[:, width:] = self._pairs(tokens[:, :-1], tokens[:, 1:], place)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        tokens, following, previous, tree = (x.ravel() for x in (tokens, following, previous, tree))
        active = np.arange(n)
        while len(active := active[(lowest := tree[active * 2 * width + 1]) < _NO_PAIR]):
            lowest = lowest[lowest < _NO_PAIR]
            base, merged, position = active * row, lowest >> 32, lowest & 0xFFFFFFFF
            taken = following[base + position]
            after, before = following[base + taken], previous[base + position]
            tokens[base + position], tokens[base + taken] = merged, -1
            following[base + position] = after
            inner = after < width
            previous[(base + after)[inner]] = position[inner]
            has = before < width
            leaves = np.concatenate([position, taken, before[has]])
            root = np.concatenate([active, active, active[has]]) * 2 * width
            node = leaves + width
            tree[root + node] = np.concatenate([
                self._pairs(merged, tokens[base + after], position),
                np.full(len(active), _NO_PAIR),
                self._pairs(tokens[(base + before)[has]], merged[has], before[has])])
            for _ in range(width.bit_length() - 1):
                node >>= 1
                below = root + 2 * node
                tree[root + node] = np.minimum(tree[below], tree[below + 1])
        tokens = tokens.reshape(n, row)
        return tokens[tokens >= 0], (tokens >= 0).sum(axis=1)


def encode_documents(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encodes every text and decodes it again: doc_id, n_tokens, token_ids, decoded.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers and ``decoded`` the
    bytes they stand for. A null text counts as empty and has no tokens. Rows stay one to one, so
    repeated rows and null ids come back as they are; other columns are not read.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(ByteBpe(ranks, pattern))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder.value
        for batch in chunks(batches):
            encoded = bpe.encode([text or "" for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, encoded), pa.int64()),
                 pa.array([ids.tobytes() for ids in encoded], pa.binary()),
                 pa.array(map(bpe.decode, encoded), pa.binary())],
                ["doc_id", "n_tokens", "token_ids", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, token_ids binary, decoded binary")
