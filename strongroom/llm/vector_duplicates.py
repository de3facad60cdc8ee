"""Near-duplicate embeddings by an inverted multi-index.

Two codebooks, each trained on one half of the vectors, form a grid of cells. Every vector is kept
in its own cell and visits the cells nearest to it, in the order of the summed distances of both
halves, until pairs at the similarity limit would be found with the target recall. Vectors that
meet in a cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.identity import connected_components
from strongroom.session import staged

SIMILARITY = 0.9
TARGET_RECALL = 0.99
"""Share of pairs exactly at the similarity limit that the visited cells must hold; closer pairs are found more often."""

SAMPLE_BYTES = 16_000_000
"""Size of the sample that the codebooks are trained on."""

CELL_VECTORS = 200
MOST_CODES = 512
BUCKET_VECTORS = 32_768
"""Vectors that a task holds at once; larger cells are split."""

COMPARED_AT_ONCE = 8_000_000


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Unit vectors as rows; shorter ones end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances, up to a constant per row."""
    return (codes ** 2).sum(axis=1) - 2 * rows @ codes.T


def _codebook(rows: np.ndarray, n_codes: int, draw: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Centres of the rows by k-means."""
    codes = rows[draw.choice(len(rows), n_codes, replace=False)]
    for _ in range(rounds):
        nearest = _distances(rows, codes).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=n_codes)
        sums = np.stack([np.bincount(nearest, column, n_codes) for column in rows.T], axis=1) if rows.shape[1] else codes
        codes = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], codes)
    return codes


@dataclass
class Grid:
    """The cells, how far a vector looks beyond its own one, and the buckets that hold them."""

    width: int
    first: np.ndarray
    second: np.ndarray
    reach: float
    buckets: np.ndarray
    """Per cell the first of its buckets, and after the last cell the number of all."""

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.width // 2
        return _distances(rows[:, :half], self.first), _distances(rows[:, half:], self.second)

    def visited(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of row and cell, by row and with a row's own cell first.

        The sorted distances of both halves are followed together: for each next code of the first
        half, the codes of the second half that still lie within reach.
        """
        first, second = self.halves(rows)
        order, other = first.argsort(axis=1), second.argsort(axis=1)
        near, far = np.take_along_axis(first, order, 1), np.take_along_axis(second, other, 1)
        owners, cells = [], []
        for rank in range(len(self.first)):
            within = near[:, rank, None] - near[:, :1] + far - far[:, :1] <= self.reach
            row, place = np.nonzero(within)
            if not len(row):
                break
            owners.append(row)
            cells.append(order[row, rank] * len(self.second) + other[row, place])
        owners, cells = np.concatenate(owners), np.concatenate(cells)
        by_row = np.argsort(owners, kind="stable")
        return owners[by_row], cells[by_row]


def train_grid(sample: np.ndarray, n_vectors: int, similarity: float, recall: float) -> Grid:
    """Codebooks, reach and buckets for ``n_vectors`` vectors like those of the sample.

    The reach is measured on pairs of a sampled vector and one made at the similarity limit in a
    random direction: the share ``recall`` of them must be found from either side.
    """
    draw = np.random.default_rng(1)
    width, half = sample.shape[1], sample.shape[1] // 2
    n_codes = min(MOST_CODES, len(sample), 1 + int((n_vectors / CELL_VECTORS) ** 0.5))
    grid = Grid(width, _codebook(sample[:, :half], n_codes, draw), _codebook(sample[:, half:], n_codes, draw), 0.0, np.zeros(0, int))
    some = sample[draw.permutation(len(sample))[:4096]]
    aside = draw.normal(size=some.shape)
    aside -= (aside * some).sum(axis=1, keepdims=True) * some
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    sides = [grid.halves(some), grid.halves(similarity * some + (1 - similarity ** 2) ** 0.5 * aside)]
    gaps = []
    for (first, second), (code, other) in (sides, sides[::-1]):
        rows = np.arange(len(some))
        gaps.append(first[rows, code.argmin(axis=1)] - first.min(axis=1) + second[rows, other.argmin(axis=1)] - second.min(axis=1))
    grid.reach = float(np.quantile(np.minimum(*gaps), recall)) + 1e-9
    first, second = grid.halves(sample)
    sizes = np.bincount(first.argmin(axis=1) * n_codes + second.argmin(axis=1), minlength=n_codes ** 2) * (n_vectors / len(sample))
    before = np.cumsum(sizes) - sizes
    grid.buckets = np.append(before, n_vectors).astype(int) // BUCKET_VECTORS
    return grid


class _Bucket:
    """The vectors of some cells, against which others are compared."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, sizes: np.ndarray, rows: np.ndarray, cells: list[np.ndarray]):
        self.nodes, self.copies, self.sizes, self.rows = nodes, copies, sizes, rows
        home = np.array([own[0] for own in cells])
        self.by_cell = {cell: np.flatnonzero(home == cell) for cell in np.unique(home).tolist()}
        self.owner, self.seen = np.repeat(np.arange(len(cells)), list(map(len, cells))), np.concatenate(cells)
        self.group = np.arange(len(nodes))
        self.links = np.zeros(len(nodes), np.int64)
        self.visits: dict[int, np.ndarray] = {}

    def visitors_of(self, cell: int) -> np.ndarray:
        """Which of the vectors visit a cell."""
        if cell not in self.visits:
            self.visits[cell] = np.bincount(self.owner[self.seen == cell], minlength=len(self.nodes)) > 0
        return self.visits[cell]

    def compare(self, nodes: np.ndarray, copies: np.ndarray, sizes: np.ndarray, rows: np.ndarray, cells: list[np.ndarray],
                similarity: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Links of each visitor, and pairs that connect all that are linked.

        A pair whose two vectors visit each other's cell is met twice and counts once, where the
        smaller number is the visitor.
        """
        links, pairs = np.zeros(len(nodes), np.int64), []
        owner, seen = np.repeat(np.arange(len(cells)), list(map(len, cells))), np.concatenate(cells)
        for cell in np.unique(seen).tolist():
            inside, visitors = self.by_cell.get(cell), owner[seen == cell]
            if inside is None:
                continue
            step = max(1, COMPARED_AT_ONCE // len(inside))
            for at in (visitors[i:i + step] for i in range(0, len(visitors), step)):
                near = rows[at] @ self.rows[inside].T >= similarity
                hit = near.any(axis=1)
                at, near = at[hit], near[hit]
                if not len(at):
                    continue
                homes, which = np.unique([cells[i][0] for i in at], return_inverse=True)
                mutual = np.stack([self.visitors_of(home)[inside] for home in homes.tolist()])[which]
                near &= (sizes[at, None] == self.sizes[inside]) & (~mutual | (nodes[at, None] < self.nodes[inside]))
                links[at] += near @ self.copies[inside]
                self.links[inside] += copies[at] @ near
                pairs += self._connect(nodes[at], near, inside)
        return links, pairs

    def _connect(self, nodes: np.ndarray, near: np.ndarray, inside: np.ndarray) -> list[tuple[int, int]]:
        """One pair per visitor and group of connected vectors that it links to; those groups become one."""
        groups = self.group[inside]
        low, high = np.where(near, groups, len(self.nodes)).min(axis=1), np.where(near, groups, -1).max(axis=1)
        one = low == high
        pairs = list(zip(nodes[one].tolist(), self.nodes[low[one]].tolist()))
        for node, linked in zip(nodes[low < high].tolist(), near[low < high]):
            groups = np.unique(self.group[inside[linked]])
            pairs += [(node, other) for other in self.nodes[groups].tolist()]
            if len(groups) > 1:
                self.group[np.isin(self.group, groups)] = groups[0]
        return pairs


_ROW = ("node", "copies", "embedding", "cells")


def _columns(batch: pa.RecordBatch, width: int) -> tuple:
    cells = batch["cells"]
    return (batch["node"].to_numpy(), batch["copies"].to_numpy(), pc.list_value_length(batch["embedding"]).to_numpy(),
            _matrix(batch["embedding"], width), np.split(cells.flatten().to_numpy(), np.cumsum(pc.list_value_length(cells).to_numpy())[:-1]))


def _usable(embedding: Column) -> Column:
    """Whether a vector has a direction: no component is null, NaN or infinite and one is not zero."""
    return F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(embedding, lambda x: x != 0),
                      F.lit(False))


def _linked(nodes: DataFrame, grid: Grid, similarity: float) -> DataFrame:
    """Rows (node, n_links) and rows (node, other) whose pairs connect all linked nodes."""
    value = nodes.schema["embedding"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 4096) for i in range(0, whole.num_rows, 4096)):
                owner, cells = grid.visited(_matrix(batch["embedding"], grid.width))
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                first, last = grid.buckets[cells], np.maximum(grid.buckets[cells + 1], grid.buckets[cells])
                home = first[starts] + batch["node"].to_numpy() % (last - first + 1)[starts]
                spread = np.repeat(np.arange(len(cells)), last - first + 1)
                bucket = first[spread] + np.arange(len(spread)) - np.repeat(np.flatnonzero(np.diff(spread, prepend=-1)), last - first + 1)
                visits = np.unique(np.stack([owner[spread], bucket]), axis=1)
                visits = visits[:, visits[1] != home[visits[0]]]
                rows = np.concatenate([np.arange(batch.num_rows), visits[0]])
                listed = pa.ListArray.from_arrays(pa.array(np.append(starts, len(cells)), pa.int32()), pa.array(cells, pa.int32()))
                placed = pa.RecordBatch.from_arrays([*(batch[name] for name in _ROW[:3]), listed], _ROW).take(pa.array(rows))
                yield placed.add_column(0, "visits", pa.array(np.arange(len(rows)) >= batch.num_rows)).add_column(
                    0, "bucket", pa.array(np.concatenate([home, visits[1]]), pa.int64()))

    def found(nodes: np.ndarray, links: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        counted = np.flatnonzero(links)
        ends = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(nodes[counted], ends[:, 0]), pa.int64()),
             pa.array(np.append(np.zeros(len(counted), np.int64), ends[:, 1]), mask=np.arange(len(counted) + len(ends)) < len(counted)),
             pa.array(np.append(links[counted], np.zeros(len(ends), np.int64)))], ["node", "other", "n_links"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads a bucket's own vectors first, then its visitors."""
        number, own, bucket = None, [], None

        def opened() -> Iterator[pa.RecordBatch]:
            nonlocal own, bucket
            if own:
                parts = [_columns(batch, grid.width) for batch in own]
                whole = [np.concatenate(column) for column in list(zip(*parts))[:4]] + [[cells for part in parts for cells in part[4]]]
                own, bucket = [], _Bucket(*whole)
                for part in parts:
                    yield found(part[0], *bucket.compare(*part, similarity))

        for whole in batches:
            kinds = whole["bucket"].to_numpy() * 2 + whole["visits"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(kinds, prepend=-1))
            for start, end in zip(starts, np.append(starts[1:], whole.num_rows)):
                batch = whole.slice(start, end - start)
                if number != kinds[start] // 2:
                    yield from opened()
                    if bucket:
                        yield found(bucket.nodes, bucket.links, [])
                    number, bucket = kinds[start] // 2, None
                if kinds[start] % 2 == 0:
                    own.append(batch)
                else:
                    yield from opened()
                    if bucket:
                        part = _columns(batch, grid.width)
                        yield found(part[0], *bucket.compare(*part, similarity))
        yield from opened()
        if bucket:
            yield found(bucket.nodes, bucket.links, [])

    placed = nodes.select(*_ROW[:3]).mapInArrow(
        place, f"bucket long, visits boolean, node long, copies long, embedding {value}, cells array<int>")
    return placed.repartition("bucket").sortWithinPartitions("bucket", "visits").mapInArrow(
        compare, "node long, other long, n_links long")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """Every row of ``vectors`` (vec_id, embedding) with the number of others within ``similarity``
    (cosine) and the smallest vec_id that links reach: vec_id, n_links, component_id, kept.

    Equal vectors are compared once. No link lies below the limit; pairs exactly at it are found
    with the given recall and closer ones more often. Vectors that are null, empty or zero or that
    hold null, NaN or infinite components, and vectors of different lengths, never link. Rows that
    repeat an id count as vectors of their own. Other columns are ignored; an empty table gives no rows.
    """
    keys = F.xxhash64(F.lit(1), "embedding").alias("key"), F.xxhash64(F.lit(2), "embedding").alias("key2")
    rows = vectors.select("vec_id", "embedding")
    usable = rows.where(_usable(F.col("embedding")))
    nodes = staged(usable.select("*", *keys).groupBy("key", "key2").agg(
        F.first("embedding").alias("embedding"), F.min("vec_id").alias("low"), F.count(F.lit(1)).alias("copies")
    ).withColumn("node", F.monotonically_increasing_id()), "vectors")
    n_nodes, width = nodes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    alone = rows.where(~_usable(F.col("embedding"))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if n_nodes:
        every = max(1, n_nodes * width * 8 // SAMPLE_BYTES)
        sample = nodes.where(F.pmod(F.xxhash64("node"), F.lit(every)) == 0).select("embedding").toArrow()["embedding"].combine_chunks()
        sample = sample if len(sample) else nodes.select("embedding").limit(1).toArrow()["embedding"].combine_chunks()
        found = staged(_linked(nodes, train_grid(_matrix(sample, width), n_nodes, similarity, recall), similarity), "vector-links")
        links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        pairs = found.where("other IS NOT NULL").select(F.col("node").alias("src"), F.col("other").alias("dst"))
        components = connected_components(links, pairs, "node")
        low = components.join(nodes.select("node", "low"), "node").groupBy("component").agg(F.min("low").alias("component_id"))
        groups = staged(nodes.select("node", "key", "key2", "low", "copies").join(
            links.join(components, "node").join(low, "component"), "node", "left").select(
            "key", "key2", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "low").alias("component_id")), "vector-groups")
        alone = alone.unionByName(usable.select("vec_id", *keys).join(groups, ["key", "key2"]).select("vec_id", "n_links", "component_id"))
    return alone.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
