"""Load rules as set-based data-quality checks.

Parquet tables enforce neither keys, uniqueness, lengths nor references, and Spark stores NULL
in a column declared required. Each rule is therefore a query that returns findings shaped
``(table_name, rule, column_name, key_value, n_rows)``; clean input gives no rows. Rules group
before they join (foreign keys are checked per distinct value), so the work per finding stays
small however many rows repeat a bad value.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.schemas import MONEY, MONEY_INTEGER_DIGITS, RULES, WAREHOUSE_SCHEMAS, TableRules

FINDING_COLUMNS = ["table_name", "rule", "column_name", "key_value", "n_rows"]


def _finding(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("column_name"),
        F.col("key_value").cast("string"), F.col("n_rows").cast("long"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _as_text(c: Column) -> Column:
    return c.cast("string")


def not_null_findings(df: DataFrame, rules: TableRules) -> DataFrame:
    """NULLs in the required columns, per column and row key."""
    failed = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in rules.required])
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rules.required])
    rows = df.where(any_null).select(
        _as_text(F.col(rules.key)).alias("key_value"), F.explode(failed).alias("column_name")
    ).where(F.col("column_name").isNotNull())
    return _finding(rows.groupBy("column_name", "key_value").agg(F.count(F.lit(1)).alias("n_rows")),
                    rules.table, "not_null")


def primary_key_findings(df: DataFrame, rules: TableRules, existing: DataFrame | None = None) -> DataFrame:
    """Key values held by more than one row of the batch, or of the batch and the stored rows.
    Keys compare exactly as stored; NULL keys are left to the not-null rule."""
    keys = df.select(rules.key)
    if existing is not None:
        keys = keys.unionByName(existing.select(rules.key))
    g = keys.where(F.col(rules.key).isNotNull()).groupBy(rules.key).agg(F.count(F.lit(1)).alias("n_rows"))
    rows = g.where(F.col("n_rows") > 1).select(
        F.lit(rules.key).alias("column_name"), _as_text(F.col(rules.key)).alias("key_value"), "n_rows"
    )
    return _finding(rows, rules.table, "primary_key")


def unique_findings(df: DataFrame, rules: TableRules, existing: DataFrame | None = None) -> DataFrame:
    """Values of the unique business columns held by more than one row; exact comparison,
    NULLs never collide."""
    frames = []
    for c in rules.unique:
        vals = df.select(c)
        if existing is not None:
            vals = vals.unionByName(existing.select(c))
        g = vals.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n_rows"))
        frames.append(g.where(F.col("n_rows") > 1).select(
            F.lit(c).alias("column_name"), F.col(c).alias("key_value"), "n_rows"))
    if not frames:
        return _finding(df.sparkSession.createDataFrame([], "column_name string, key_value string, n_rows long"),
                        rules.table, "unique")
    return _finding(_union(frames), rules.table, "unique")


def foreign_key_findings(df: DataFrame, rules: TableRules, parents: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL reference values with no parent row, counted per value. A NULL reference passes."""
    frames = []
    for fk in rules.foreign_keys:
        if fk.parent not in parents:
            continue
        values = df.where(F.col(fk.column).isNotNull()).groupBy(fk.column).agg(F.count(F.lit(1)).alias("n_rows"))
        parent_keys = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct()
        orphans = values.join(parent_keys, fk.column, "left_anti")
        frames.append(orphans.select(F.lit(fk.column).alias("column_name"),
                                     _as_text(F.col(fk.column)).alias("key_value"), "n_rows"))
    if not frames:
        return _finding(df.sparkSession.createDataFrame([], "column_name string, key_value string, n_rows long"),
                        rules.table, "foreign_key")
    return _finding(_union(frames), rules.table, "foreign_key")


def length_violation(column: str, limit: int) -> Column:
    """True when the text is longer than ``limit`` characters once trailing blanks are removed
    (surplus trailing blanks are accepted, leading blanks count)."""
    return F.length(F.rtrim(F.col(column))) > limit


def money_overflow(column: str) -> Column:
    """True when the amount needs more than the stored integer digits."""
    return F.abs(F.col(column)) >= F.lit(10 ** MONEY_INTEGER_DIGITS)


def value_limit_findings(df: DataFrame, rules: TableRules) -> DataFrame:
    """Text over its declared length ('length') and money beyond its digits ('numeric_overflow'),
    judged on the raw values before any conversion."""
    checks = [(c, "length", length_violation(c, n)) for c, n in rules.lengths.items() if c in df.columns]
    checks += [(c, "numeric_overflow", money_overflow(c)) for c in rules.money if c in df.columns]
    if not checks:
        empty = df.sparkSession.createDataFrame([], "rule string, column_name string, key_value string, n_rows long")
        return empty.select(F.lit(rules.table).alias("table_name"), *[F.col(c) for c in FINDING_COLUMNS[1:]])
    failed = F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
                       for c, rule, cond in checks])
    any_fail = reduce(lambda a, b: a | b, [F.coalesce(cond, F.lit(False)) for _, _, cond in checks])
    rows = df.where(any_fail).select(
        _as_text(F.col(rules.key)).alias("key_value"), F.explode(failed).alias("f")
    ).where(F.col("f").isNotNull())
    g = rows.groupBy("f.rule", "f.column_name", "key_value").agg(F.count(F.lit(1)).alias("n_rows"))
    return g.select(F.lit(rules.table).alias("table_name"), "rule", "column_name",
                    F.col("key_value").cast("string"), F.col("n_rows").cast("long"))


def _each(tables: dict[str, DataFrame], fn) -> DataFrame:
    return _union([fn(df, RULES[name]) for name, df in tables.items() if name in RULES])


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return _each(tables, not_null_findings)


def check_primary_key(tables: dict[str, DataFrame], existing: dict[str, DataFrame] | None = None) -> DataFrame:
    existing = existing or {}
    return _each(tables, lambda df, r: primary_key_findings(df, r, existing.get(r.table)))


def check_unique(tables: dict[str, DataFrame], existing: dict[str, DataFrame] | None = None) -> DataFrame:
    existing = existing or {}
    picked = {n: df for n, df in tables.items() if n in RULES and RULES[n].unique}
    return _each(picked, lambda df, r: unique_findings(df, r, existing.get(r.table)))


def check_foreign_keys(tables: dict[str, DataFrame], parents: dict[str, DataFrame]) -> DataFrame:
    picked = {n: df for n, df in tables.items() if n in RULES and RULES[n].foreign_keys}
    return _each(picked, lambda df, r: foreign_key_findings(df, r, parents))


def check_value_limits(tables: dict[str, DataFrame]) -> DataFrame:
    return _each(tables, value_limit_findings)


def batch_findings(batch: DataFrame, rules: TableRules, stored: DataFrame, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rules that rows of a batch break, judged together with the rows already stored.

    Stored rows that break a rule among themselves are not reported.
    """
    def meeting(column: str) -> DataFrame:
        return stored.join(batch.select(column).distinct(), column, "left_semi")

    return _union([
        not_null_findings(batch, rules), value_limit_findings(batch, rules), primary_key_findings(batch, rules, meeting(rules.key)),
        *(unique_findings(batch, replace(rules, unique=(column,)), meeting(column)) for column in rules.unique),
        foreign_key_findings(batch, rules, parents or {}),
    ])


def all_findings(tables: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Every rule over every table. References resolve against the given tables and the calendar."""
    parents = {n: tables[n] for n in ("dim_customers", "dim_accounts", "dim_branches") if n in tables}
    parents["dim_date"] = calendar
    return _union([
        check_not_null(tables), check_primary_key(tables), check_unique(tables),
        check_foreign_keys(tables, parents), check_value_limits(tables),
    ])


def data_quality_scorecard(tables: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Findings and affected rows per (table, rule, column), with the table's row count."""
    findings = all_findings(tables, calendar)
    summary = findings.groupBy("table_name", "rule", "column_name").agg(
        F.count(F.lit(1)).alias("n_findings"), F.sum("n_rows").cast("long").alias("n_rows")
    )
    sizes = _union([df.groupBy().agg(F.count(F.lit(1)).alias("total_rows")).select(
        F.lit(name).alias("table_name"), "total_rows") for name, df in tables.items()])
    return summary.join(F.broadcast(sizes), "table_name")


def conform_types(feed: DataFrame) -> DataFrame:
    """Raw feed rows in the fact's column order and types; ``txn_seq`` is kept as the posting
    order and ``ingested_at`` dropped. An amount needing more than 13 integer digits becomes
    NULL; nothing else changes."""
    return feed.select(
        "transaction_id", "account_id", "branch_id", "date_id", "transaction_type",
        F.col("amount").try_cast(MONEY).alias("amount"), "execution_timestamp", "txn_seq",
    )


DEFAULTS = {
    "dim_customers": {"risk_tier": lambda load_ts: F.lit("Low"),
                      "created_at": lambda load_ts: F.lit(load_ts).cast("timestamp_ntz")},
    "dim_accounts": {"is_active": lambda load_ts: F.lit(True)},
    "fact_transactions": {"transaction_id": lambda load_ts: F.expr("uuid()"),
                          "execution_timestamp": lambda load_ts: F.lit(load_ts).cast("timestamp_ntz")},
}
"""Declared column defaults; each is a function of the load time."""


def add_omitted_columns(batch: DataFrame, table: str, load_ts: str) -> DataFrame:
    """The batch with declared defaults in the columns that it omits, and nothing else changed."""
    return batch.withColumns({c: value(load_ts) for c, value in DEFAULTS.get(table, {}).items() if c not in batch.columns})


def apply_defaults(batch: DataFrame, table: str, load_ts: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fill the declared defaults into target columns the batch omits. A column the batch has
    keeps its values, explicit NULLs included. Output: ``keep`` columns, then the target's
    columns in declared order."""
    target = WAREHOUSE_SCHEMAS[table]
    out = [F.col(c) for c in keep]
    for f in target.fields:
        if f.name in batch.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in DEFAULTS.get(table, {}):
            out.append(DEFAULTS[table][f.name](load_ts).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return batch.select(*out)
