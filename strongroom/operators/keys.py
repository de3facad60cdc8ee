"""Keys: dense surrogate keys, UUID identities, natural-key lookups and random key draws.

Dense keys need a global order, and ``row_number()`` over an unpartitioned window sends every
row to one task. Here rows are range-partitioned on the order, sorted within partitions and
tagged with their partition and position; that tagging is checkpointed so retries and reruns
cannot move rows between ranges. Each partition then adds the count of all partitions before
it, a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.draws import draw
from strongroom.functions.ids import uuid_from_columns

_POSITION_BITS = 33


def _order_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_surrogate_keys(df: DataFrame, key: str, order: list[str | Column], after: int = 0,
                          num_partitions: int | None = None) -> DataFrame:
    """Add ``key`` = ``after + 1, after + 2, ...`` in ``order``, with no gaps or repeats.

    Rows equal in every ordering column are interchangeable; pass enough columns to make the
    order total when that matters.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_cols(order)
    tagged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    placed = tagged.select(
        "*", F.shiftright("_rid", _POSITION_BITS).alias("_part"),
        (F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))).alias("_pos"),
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    keyed = placed.join(F.broadcast(offsets), "_part")
    return keyed.withColumn(key, (F.lit(int(after)) + F.col("_off") + F.col("_pos") + 1).cast("long")).drop(
        "_rid", "_part", "_pos", "_off"
    )


def max_key(df: DataFrame, key: str) -> int:
    """Largest stored key, 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def row_uuids(df: DataFrame, from_cols: list[str] | None = None, out: str = "row_uuid") -> DataFrame:
    """Add a UUID text per row: repeatable from ``from_cols`` (equal values, equal UUIDs), or a
    random version-4 UUID per row when ``from_cols`` is None."""
    value = uuid_from_columns(*from_cols) if from_cols else F.expr("uuid()")
    return df.withColumn(out, value)


def resolve_keys(children: DataFrame, parents: DataFrame, natural_key: str, key: str) -> DataFrame:
    """Each child row with its parent's surrogate ``key``, found by the exact ``natural_key``.

    When several parents hold the value, ``n_matches`` counts them and the smallest key wins;
    NULL or unknown values resolve to NULL with 0 matches.
    """
    lookup = parents.where(F.col(natural_key).isNotNull()).groupBy(natural_key).agg(
        F.min(key).alias(key), F.count(F.lit(1)).alias("n_matches")
    )
    joined = children.join(lookup, natural_key, "left")
    return joined.withColumn("n_matches", F.coalesce("n_matches", F.lit(0)).cast("long"))


def number_copies(df: DataFrame, out: str = "_copy") -> DataFrame:
    """The same rows with ``out`` = 1, 2, ... telling identical rows apart."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.withColumn(out, F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).drop("_copies")


def number_keys(dim: DataFrame, key: str) -> tuple[DataFrame, int]:
    """The distinct values of ``dim[key]`` numbered 0..k-1, and k."""
    values = dim.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = assign_surrogate_keys(values, "_idx", [key], after=-1)
    k = numbered.count()
    return numbered, k


def draw_keys(rows: DataFrame, dim: DataFrame, key: str, seed: int, out: str | None = None,
              identity: list[str] | None = None) -> DataFrame:
    """Give every row a key drawn uniformly, with replacement, from ``dim[key]``; the draw
    depends only on the seed and the row's ``identity`` columns. By default these are all columns
    and a number per identical row, so that repeated rows draw independently."""
    out = out or key
    numbered, k = number_keys(dim, key)
    if k == 0:
        raise ValueError(f"no {key} values to draw from")
    columns = rows.columns
    if not identity:
        rows = number_copies(rows)
    ident = identity or rows.columns
    idx = F.pmod(draw(seed, f"fk:{out}", *ident), F.lit(k))
    side = numbered.select(F.col("_idx"), F.col(key).alias(f"_{out}_drawn"))
    joined = rows.withColumn("_idx", idx).join(side, "_idx")
    cols = [F.col(f"_{out}_drawn").alias(out) if c == out else F.col(c) for c in columns]
    if out not in columns:
        cols.append(F.col(f"_{out}_drawn").alias(out))
    return joined.select(*cols)
