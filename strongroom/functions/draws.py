"""Repeatable random numbers.

``rand(seed)`` depends on how rows are partitioned, so generated tables would change with the
cluster size. A draw here is a 64-bit hash of the seed, a stream name (one per generated column)
and the row's identity, so it is the same on any partitioning and any run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(values) -> list[Column]:
    return [F.col(v) if isinstance(v, str) else v for v in values]


def draw(seed: int, stream: str, *identity: str | Column) -> Column:
    """A non-negative 63-bit integer that depends only on seed, stream and identity."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *_cols(identity))
    return F.pmod(h, F.lit(0x7FFFFFFFFFFFFFFF))


def uniform_below(n: int | Column, seed: int, stream: str, *identity: str | Column) -> Column:
    """An integer drawn uniformly from ``0 .. n-1``."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.pmod(draw(seed, stream, *identity), n.cast("long"))


def pick(options: list[str], seed: int, stream: str, *identity: str | Column) -> Column:
    """One of ``options``, each with equal probability."""
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (uniform_below(len(options), seed, stream, *identity) + 1).cast("int"))
