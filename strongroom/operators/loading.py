"""Checked loading of landing batches into the star schema.

Two policies:

* ``load_star_schema`` is all-or-nothing: every rule runs over every batch first, and one
  finding rejects the whole load before any table is written.
* ``quarantine_load`` judges each row: rows named by a rule, or referencing a parent that is
  not itself good, go to a quarantine table with every reason; the rest load. Parents are
  judged before their children. Each table write is an overwrite recorded in a load log, so a
  rerun after a stop rewrites only what is missing and never appends a row twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.ids import WHOLE_ROW_JSON
from strongroom.functions.money import signed_amount
from strongroom.operators import quality
from strongroom.operators.balances import post_balances
from strongroom.schemas import MONEY, MONEY_INTEGER_DIGITS, RULES, WAREHOUSE_SCHEMAS, TableRules
from strongroom.session import repeated_hashes, staged
from strongroom.sources.warehouse import Warehouse

FACT_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["fact_transactions"].fields]
LOADED_FACT_COLUMNS = FACT_COLUMNS + ["txn_seq"]
"""Loaded facts carry the declared columns and, last, the posting sequence they were posted in."""

TARGET_OF = {"dim_branches": "dim_branches", "dim_customers": "dim_customers", "dim_accounts": "dim_accounts",
             "transaction_feed": "fact_transactions"}
"""Warehouse table each landing table loads into."""


class UnfitBalance(ValueError):
    """A posted balance is missing or needs more digits than the fact stores."""


def posted_balance_findings(posted: DataFrame) -> DataFrame:
    """Transactions whose posted balance is missing or needs more than the stored integer digits."""
    balance = "post_transaction_balance"
    rule = F.when(F.col(balance).isNull(), "not_null").when(quality.money_overflow(balance), "numeric_overflow")
    return posted.withColumn("rule", rule).where("rule IS NOT NULL").groupBy("rule", "transaction_id").agg(
        F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("fact_transactions").alias("table_name"), "rule", F.lit(balance).alias("column_name"),
        F.col("transaction_id").alias("key_value"), "n_rows")


def posted_fact(feed: DataFrame) -> DataFrame:
    """Feed rows posted in sequence order and conformed to the fact types.

    Posting happens at once; a balance that the fact cannot hold stops it, before any table is
    written."""
    posted = staged(post_balances(feed), "posted-feed")
    unfit = posted_balance_findings(posted).first()
    if unfit is not None:
        raise UnfitBalance(f"balance of transaction {unfit['key_value']} breaks the rule {unfit['rule']}")
    return _typed_fact(posted)


def _fitting_balances(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The good rows of a judged feed with their balances, and the feed judged anew.

    A transaction that takes its account's balance beyond what the fact can hold is set aside like any
    bad row, and the account's others are posted without it, until all balances fit. Where no account
    moves that much money in all, every balance fits.
    """
    good = judged.where(F.size("reasons") == 0).drop("reasons")
    balance = "post_transaction_balance"
    limit = F.lit(10 ** MONEY_INTEGER_DIGITS)
    breaks = (F.abs(F.col(balance)) >= limit) & (F.abs(F.col(balance) - signed_amount()) < limit)
    large = good.groupBy("account_id").agg(F.sum(F.abs("amount")).alias("moved")).where(F.col("moved") >= limit)
    if large.isEmpty():
        return post_balances(good), judged
    posted = staged(post_balances(good), "posted-feed")
    while not (breaking := posted.where(breaks)).isEmpty():
        rejected = breaking.drop(balance).withColumn("reasons", F.array(F.lit(f"numeric_overflow:{balance}")))
        kept = posted.where(~breaks).drop(balance)
        judged = staged(judged.where(F.size("reasons") > 0).unionByName(rejected).unionByName(
            kept.withColumn("reasons", F.array().cast("array<string>"))), "load-judged-balances")
        posted = staged(post_balances(kept), "posted-feed")
    return posted, judged


def _typed_fact(posted: DataFrame) -> DataFrame:
    return posted.select(
        "transaction_id", "account_id", "branch_id", "date_id", "transaction_type",
        F.col("amount").cast(MONEY).alias("amount"),
        F.col("post_transaction_balance").cast(MONEY).alias("post_transaction_balance"),
        "execution_timestamp", "txn_seq",
    )


def _typed_dimension(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMAS[table].fields])


def load_star_schema(batches: dict[str, DataFrame], calendar: DataFrame, wh: Warehouse, load_ts: str) -> DataFrame:
    """Validate every batch, then write all five tables parents first, or none at all.

    Columns that a batch omits get their declared defaults first; ``load_ts`` is the load time among them.

    ``batches`` holds the landing dim_branches, dim_customers, dim_accounts and
    transaction_feed. Returns one row per target table with rows_in, violations, rows_written
    and status ('loaded' or 'rejected').
    """
    spark = wh.spark
    omitting = {name for name, df in batches.items() if set(quality.DEFAULTS.get(TARGET_OF[name], {})) - set(df.columns)}
    batches = {name: staged(quality.add_omitted_columns(df, TARGET_OF[name], load_ts), "load-defaults") if name in omitting else df
               for name, df in batches.items()}
    findings = quality.all_findings(batches, calendar)
    per_table = {r["table_name"]: int(r["n"]) for r in
                 findings.groupBy("table_name").agg(F.sum("n_rows").alias("n")).collect()}
    rows_in = {name: df.count() for name, df in batches.items()}
    rows_in_calendar = calendar.count()
    rejected = any(v > 0 for v in per_table.values())
    targets = {} if rejected else {
        "dim_branches": _typed_dimension(batches["dim_branches"], "dim_branches"),
        "dim_customers": _typed_dimension(batches["dim_customers"], "dim_customers"),
        "dim_accounts": _typed_dimension(batches["dim_accounts"], "dim_accounts"),
        "dim_date": calendar,
        "fact_transactions": posted_fact(batches["transaction_feed"]).select(*LOADED_FACT_COLUMNS),
    }
    if not rejected:
        for name in ("dim_branches", "dim_customers", "dim_accounts", "dim_date", "fact_transactions"):
            wh.overwrite(targets[name], name)
    report = []
    for source, target in list(TARGET_OF.items()) + [("dim_date", "dim_date")]:
        n_in = rows_in_calendar if target == "dim_date" else rows_in[source]
        report.append((target, n_in, per_table.get(source, 0), 0 if rejected else n_in,
                       "rejected" if rejected else "loaded"))
    order = ["dim_branches", "dim_customers", "dim_accounts", "dim_date", "fact_transactions"]
    report.sort(key=lambda r: order.index(r[0]))
    return spark.createDataFrame(
        report, "table_name string, rows_in long, violations long, rows_written long, status string"
    )


def _flag_repeats(df: DataFrame, column: str, reason: str) -> tuple[DataFrame, F.Column]:
    """Only rows whose hash repeats are shuffled with their values."""
    tag = reason.replace(":", "_")
    known = df.where(F.col(column).isNotNull()).select(column)
    suspects = known.join(repeated_hashes(known.select(F.xxhash64(column).alias("_hash")), F.count(F.lit(1)) > 1), F.xxhash64(column) == F.col("_hash"), "left_semi")
    repeated = staged(suspects.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        column, F.lit(True).alias(f"_r_{tag}")), "load-repeated-values")
    return df.join(repeated, column, "left"), F.when(F.col(f"_r_{tag}"), F.lit(reason))


def judge_rows(df: DataFrame, rules: TableRules, good_parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``reasons``: every rule the row breaks, as ``rule:column`` texts (empty when good).

    ``good_parents`` maps a reference column to the keys of parent rows already judged good. Repeated
    and orphaned keys are found first; they are few, so the rows themselves need no shuffle to meet them.
    """
    flags = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in rules.required]
    flags += [F.when(quality.length_violation(c, n), F.lit(f"length:{c}")) for c, n in rules.lengths.items()]
    flags += [F.when(quality.money_overflow(c), F.lit(f"numeric_overflow:{c}")) for c in rules.money]
    df, pk = _flag_repeats(df, rules.key, f"primary_key:{rules.key}")
    flags.append(pk)
    for c in rules.unique:
        df, u = _flag_repeats(df, c, f"unique:{c}")
        flags.append(u)
    for fk in rules.foreign_keys:
        if fk.column not in good_parents:
            continue
        parent = good_parents[fk.column].select(F.col(fk.parent_column).alias(fk.column))
        orphaned = staged(df.where(F.col(fk.column).isNotNull()).select(fk.column).distinct().join(parent, fk.column, "left_anti").withColumn(
            f"_p_{fk.column}", F.lit(True)), "load-orphaned-keys")
        df = df.join(orphaned, fk.column, "left")
        flags.append(F.when(F.col(f"_p_{fk.column}"), F.lit(f"foreign_key:{fk.column}")))
    reasons = F.filter(F.array(*flags), lambda x: x.isNotNull())
    helper = [c for c in df.columns if c.startswith(("_c_", "_r_", "_p_"))]
    return df.withColumn("reasons", reasons).drop(*helper)


def collapse_redeliveries(feed: DataFrame) -> DataFrame:
    """Feed rows equal in every column but ``ingested_at`` reduced to their earliest copy."""
    others = [c for c in feed.columns if c != "ingested_at"]
    hashes = repeated_hashes(feed.select(F.xxhash64(*others).alias("_hash")), F.count(F.lit(1)) > 1)
    same = F.xxhash64(*others) == F.col("_hash")
    copies = feed.join(hashes, same, "left_semi").groupBy(*others).agg(F.min("ingested_at").alias("ingested_at"))
    return feed.join(hashes, same, "left_anti").unionByName(copies.select(*feed.columns))


LOAD_LOG = "load_log"
QUARANTINE = "quarantine"


LOG_SCHEMA = "load_id string, table_name string, n_rows long"


def _log_path(wh: Warehouse) -> str | None:
    return f"{wh.location}/_{LOAD_LOG}" if wh.location else None


def _committed(wh: Warehouse, load_id: str) -> dict[str, int]:
    """Tables an earlier run of ``load_id`` wrote completely, with their row counts."""
    path = _log_path(wh)
    if path is not None:
        wh.spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(path)
        log = wh.spark.read.schema(LOG_SCHEMA).parquet(path)
    elif wh.exists(LOAD_LOG):
        log = wh.table(LOAD_LOG)
    else:
        return {}
    rows = log.where(F.col("load_id") == load_id).collect()
    return {r["table_name"]: int(r["n_rows"]) for r in rows}


def _commit(wh: Warehouse, load_id: str, table: str, n_rows: int) -> None:
    """Record that ``table`` was written completely; a small Parquet append next to the tables."""
    entry = wh.spark.createDataFrame([(load_id, table, n_rows)], LOG_SCHEMA)
    path = _log_path(wh)
    if path is not None:
        entry.coalesce(1).write.mode("append").parquet(path)
    else:
        wh.append(entry, LOAD_LOG)


def quarantine_load(batches: dict[str, DataFrame], calendar: DataFrame, wh: Warehouse, load_id: str,
                    tables: tuple[str, ...] | None = None) -> DataFrame:
    """Load good rows and quarantine bad ones with all their reasons.

    With ``tables``, only those targets are written (a partial run), and batches after the last of them
    are not judged; targets already committed under ``load_id`` with their row count are skipped, so
    rerunning the same load finishes it exactly once. Returns one row per judged target and the
    calendar with rows_in, rows_collapsed, rows_loaded and rows_quarantined.
    """
    spark = wh.spark
    feed_in = batches["transaction_feed"]
    sources = list(TARGET_OF)
    if tables and QUARANTINE not in tables:
        sources = sources[:max((i + 1 for i, name in enumerate(sources) if TARGET_OF[name] in tables), default=0)]
    judged: dict[str, DataFrame] = {}
    good: dict[str, DataFrame] = {}
    inputs = {"dim_branches": batches["dim_branches"], "dim_customers": batches["dim_customers"],
              "dim_accounts": batches["dim_accounts"]}
    if "transaction_feed" in sources:
        inputs["transaction_feed"] = collapse_redeliveries(feed_in)
    for name in sources:
        parents = {}
        if name == "dim_accounts":
            parents = {"customer_id": good["dim_customers"]}
        elif name == "transaction_feed":
            parents = {"account_id": good["dim_accounts"], "branch_id": good["dim_branches"], "date_id": calendar}
        judged[name] = staged(judge_rows(inputs[name], RULES[name], parents), f"load-judged-{name}", "zstd")
        good[name] = judged[name].where(F.size("reasons") == 0).drop("reasons")
    outputs = {name: _typed_dimension(good[name], name) for name in sources if name != "transaction_feed"} | {"dim_date": calendar}
    if "transaction_feed" in sources:
        posted, judged["transaction_feed"] = _fitting_balances(judged["transaction_feed"])
        outputs["fact_transactions"] = _typed_fact(posted).select(*LOADED_FACT_COLUMNS)
        outputs[QUARANTINE] = reduce(DataFrame.unionByName, [
            judged[n].where(F.size("reasons") > 0).select(
                F.lit(TARGET_OF[n]).alias("table_name"),
                F.col(RULES[n].key).cast("string").alias("key_value"),
                "reasons",
                F.to_json(F.struct(*[F.col(c) for c in inputs[n].columns]), WHOLE_ROW_JSON).alias("row_json"),
            ) for n in judged
        ])
    stats = reduce(DataFrame.unionByName, [
        judged[n].agg(F.count(F.lit(1)).alias("n"), F.sum((F.size("reasons") == 0).cast("long")).alias("good"))
        .select(F.lit(n).alias("table"), "n", F.coalesce("good", F.lit(0)).alias("good")) for n in judged
    ] + [feed_in.agg(F.count(F.lit(1)).alias("n")).select(F.lit("_feed_in").alias("table"), "n",
                                                           F.lit(0).cast("long").alias("good")),
         calendar.agg(F.count(F.lit(1)).alias("n")).select(F.lit("dim_date").alias("table"), "n",
                                                            F.col("n").alias("good"))])
    counted = {r["table"]: (int(r["n"]), int(r["good"])) for r in stats.collect()}
    expected = {TARGET_OF[n]: counted[n][1] for n in judged}
    expected["dim_date"] = counted["dim_date"][0]
    expected[QUARANTINE] = sum(counted[n][0] - counted[n][1] for n in judged)

    done = _committed(wh, load_id)
    wanted = tables or tuple(outputs)
    for name in ("dim_branches", "dim_customers", "dim_accounts", "dim_date", "fact_transactions", QUARANTINE):
        if name not in wanted:
            continue
        if done.get(name) == expected[name] and wh.exists(name) and wh.count(name) == expected[name]:
            continue
        wh.overwrite(outputs[name], name)
        _commit(wh, load_id, name, expected[name])

    report = []
    for source in sources:
        n_after, n_good = counted[source]
        n_in = counted["_feed_in"][0] if source == "transaction_feed" else n_after
        report.append((TARGET_OF[source], n_in, n_in - n_after, n_good, n_after - n_good))
    n_days = counted["dim_date"][0]
    report.insert(min(3, len(report)), ("dim_date", n_days, 0, n_days, 0))
    return spark.createDataFrame(
        report, "table_name string, rows_in long, rows_collapsed long, rows_loaded long, rows_quarantined long"
    )


def written_counts(wh: Warehouse, names: tuple[str, ...]) -> DataFrame:
    """Row count of each named table (0 when absent)."""
    rows = [(n, wh.count(n) if wh.exists(n) else 0) for n in names]
    return wh.spark.createDataFrame(rows, "table_name string, n_rows long")
