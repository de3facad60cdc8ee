"""Warehouse jobs: creating, resetting and bootstrapping the star schema, snapshots and views,
checked loads, onboarding, seeding a synthetic warehouse and incremental posting.

Each job works in a fresh warehouse database of its own. Where a job acts on "existing" tables,
the given landing dimensions are first stored there, so they are the tables it replaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongroom.operators import archiving, balances, corrections, generate, history, loading, onboarding, quality, refresh, reports
from strongroom.operators.calendar import default_calendar
from strongroom.operators.keys import assign_surrogate_keys, max_key
from strongroom.operators.loading import TARGET_OF
from strongroom.plans.common import AS_OF, LOAD_TS, SEED, Landing, fresh_tables, fresh_warehouse
from strongroom.schemas import LIVE_VIEWS, REPORT_SCHEMAS, RULES, SNAPSHOTS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from strongroom.session import staged
from strongroom.sources.files import read_table
from strongroom.sources.warehouse import Warehouse, column_listing
from strongroom.schemas import LANDING_SCHEMAS

GIVEN_DIMENSIONS = ("dim_customers", "dim_branches", "dim_accounts")
DERIVED_OBJECTS = tuple(LIVE_VIEWS) + tuple(SNAPSHOTS)
"""Objects computed from the tables; dropped before them."""
DROP_ORDER = DERIVED_OBJECTS + ("fact_transactions", "dim_accounts", "dim_customers", "dim_branches", "dim_date")
"""Children before parents, derived results first."""

SALAMI_VIEW_SQL = """
SELECT account_id, COUNT(account_id) AS total_transactions, CAST(0.0 AS DOUBLE) AS amount_variance
FROM {fact} GROUP BY account_id
HAVING COUNT(account_id) >= 4 AND MIN(amount) = MAX(amount)
ORDER BY total_transactions DESC, account_id
"""
"""Spark SQL of the live salami-slicing alert view over a fact table."""


def _with_given(spark: SparkSession, root: str, label: str) -> tuple[Landing, Warehouse]:
    land = Landing(spark, root)
    wh = fresh_warehouse(spark, label)
    for name in GIVEN_DIMENSIONS:
        wh.overwrite(land.table(name), name)
    return land, wh


def create_tables(wh: Warehouse) -> DataFrame:
    """Create the five warehouse tables empty with their declared types, replacing any tables of
    those names; returns the stored column listing."""
    for name in WAREHOUSE_TABLES:
        wh.create_empty(name, WAREHOUSE_SCHEMAS[name])
    return column_listing(wh.spark, {name: wh.table(name).schema for name in WAREHOUSE_TABLES})


def reset_tables(wh: Warehouse) -> DataFrame:
    """Drop the tables, snapshots and the alert view where present, derived results first."""
    rows = []
    for name in DROP_ORDER:
        existed = wh.drop(name)
        rows.append((name, existed, wh.exists(name)))
    return wh.spark.createDataFrame(rows, "object_name string, existed boolean, exists boolean")


def register_alert_view(wh: Warehouse) -> None:
    """The live salami-slicing view over the warehouse fact, recomputed on every read."""
    wh.create_view("vw_salami_slicing_alerts", SALAMI_VIEW_SQL.format(fact=wh.qualified("fact_transactions")))


def refresh_dashboards(wh: Warehouse, calendar: DataFrame) -> DataFrame:
    """Recompute and overwrite the three snapshots from the current tables and (re)register the
    live alert view; returns each object's row count."""
    fact, branches = wh.table("fact_transactions"), wh.table("dim_branches")
    accounts, customers = wh.table("dim_accounts"), wh.table("dim_customers")
    fresh = {
        "mvw_daily_branch_activity": reports.daily_branch_activity(fact, branches, calendar),
        "mvw_transaction_anomalies": reports.transaction_anomalies(fact, accounts, customers),
        "mvw_rolling_balances": balances.rolling_balances(fact, accounts, customers),
    }
    for name, df in fresh.items():
        wh.overwrite(df, name)
    register_alert_view(wh)
    rows = [(name, wh.count(name)) for name in list(fresh) + list(LIVE_VIEWS)]
    return wh.spark.createDataFrame(rows, "object_name string, n_rows long")


def warehouse_bootstrap(wh: Warehouse) -> DataFrame:
    """Reset, then create the five typed empty tables, the three empty snapshots and the live
    view; returns each object's kind, column count and row count."""
    reset_tables(wh)
    create_tables(wh)
    for name in SNAPSHOTS:
        wh.create_empty(name, REPORT_SCHEMAS[name])
    register_alert_view(wh)
    rows = []
    for name, kind in [(t, "table") for t in WAREHOUSE_TABLES] + [(s, "snapshot") for s in SNAPSHOTS] + \
            [(v, "view") for v in LIVE_VIEWS]:
        rows.append((name, kind, len(wh.table(name).columns), wh.count(name)))
    return wh.spark.createDataFrame(rows, "object_name string, kind string, n_columns int, n_rows long")


def read_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored feed, checked against and read with its declared schema."""
    return read_table(spark, f"{root.rstrip('/')}/transaction_feed.parquet", LANDING_SCHEMAS["transaction_feed"])


def create_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Create the empty warehouse over a copy of the given dimensions."""
    _, wh = _with_given(spark, root, "create")
    return create_tables(wh)


def reset_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Drop every warehouse object from a warehouse holding the given dimensions."""
    _, wh = _with_given(spark, root, "reset")
    return reset_tables(wh)


def warehouse_bootstrap_job(spark: SparkSession, root: str) -> DataFrame:
    """Reset and recreate the warehouse over a copy of the given dimensions."""
    _, wh = _with_given(spark, root, "bootstrap")
    return warehouse_bootstrap(wh)


def _reporting_warehouse(spark: SparkSession, root: str, label: str) -> tuple[Landing, Warehouse]:
    land, wh = _with_given(spark, root, label)
    wh.overwrite(land.feed, "fact_transactions")
    wh.overwrite(land.calendar, "dim_date")
    return land, wh


def materialize(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as the snapshot ``name``, replacing any earlier one, and read it back."""
    wh.overwrite(df, name)
    return wh.table(name)


def materialize_job(spark: SparkSession, root: str) -> DataFrame:
    """The salami-slicing alerts stored as a snapshot and read back."""
    land = Landing(spark, root)
    wh = fresh_warehouse(spark, "materialize")
    return materialize(wh, "salami_slicing_alerts", reports.salami_slicing_alerts(land.feed))


def refresh_dashboards_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the landing tables, then refresh the dashboard snapshots and the live view."""
    land, wh = _reporting_warehouse(spark, root, "dashboards")
    return refresh_dashboards(wh, land.calendar)


def sql_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Expose the tables and the four reports to SQL under the warehouse names (session views)
    and count what each returns."""
    land, wh = _reporting_warehouse(spark, root, "sqlviews")
    refresh_dashboards(wh, land.calendar)
    names = list(WAREHOUSE_TABLES) + list(SNAPSHOTS) + list(LIVE_VIEWS)
    for name in names:
        wh.table(name).createOrReplaceTempView(name)
    rows = [(name, spark.sql(f"SELECT COUNT(*) AS n FROM {name}").first()["n"]) for name in names]
    return spark.createDataFrame(rows, "object_name string, n_rows long")


def _batches(land: Landing) -> dict[str, DataFrame]:
    return {name: land.table(name) for name in ("dim_branches", "dim_customers", "dim_accounts", "transaction_feed")}


def load_star_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """All-or-nothing load of the landing batches into a fresh warehouse."""
    land = Landing(spark, root)
    wh = fresh_warehouse(spark, "load")
    return loading.load_star_schema(_batches(land), land.calendar, wh, LOAD_TS)


def quarantine_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load good rows and quarantine bad ones, into a fresh warehouse."""
    land = Landing(spark, root)
    wh = fresh_warehouse(spark, "quarantine")
    return loading.quarantine_load(_batches(land), land.calendar, wh, load_id=f"{root}@{LOAD_TS}")


def onboard_signups_job(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject signup forms, appending new customers before their accounts and storing
    the rejected forms with their reasons."""
    land, wh = _with_given(spark, root, "onboard")
    out, new_customers, new_accounts, rejected = onboarding.onboard(
        land.signups, wh.table("dim_customers"), wh.table("dim_accounts"), LOAD_TS
    )
    wh.append(new_customers, "dim_customers")
    wh.append(new_accounts, "dim_accounts")
    wh.overwrite(rejected, "signup_rejections")
    return out


def seed_synthetic_warehouse(spark: SparkSession, wh: Warehouse, seed: int = SEED, as_of: str = AS_OF,
                             load_ts: str = LOAD_TS, n_branches: int = 5, n_customers: int = 50,
                             n_transactions: int = 10_000, every: int = 500,
                             like: dict | None = None) -> DataFrame:
    """Build, validate and write a reproducible synthetic warehouse with a planted salami attack.

    Order matters: transactions are drawn before the ghost account exists, so the ghost gets only
    its planted rows; the pattern is planted before balances are posted. Every rule runs on every
    table before any write; parents are written before children.
    """
    like = like or {}
    calendar = default_calendar(spark)
    branches = generate.generate_branches(spark, n_branches, seed, like.get("dim_branches"))
    customers = generate.generate_customers(spark, n_customers, seed, load_ts, like.get("dim_customers"))
    accounts = generate.generate_accounts(customers, as_of, seed, like.get("dim_accounts")).checkpoint()
    ledger = generate.generate_transactions(spark, accounts, branches, calendar, n_transactions, seed)
    ghost = generate.ghost_records(customers, accounts, as_of, "system.daemon@ops.internal.example")
    customers = customers.unionByName(generate.ghost_customer_row(ghost, load_ts))
    accounts = accounts.unionByName(generate.ghost_account_row(ghost))
    ghost_account = int(ghost.first()["account_id"])
    ledger = generate.inject_pattern(ledger, ghost_account, every=every)
    ledger = ledger.withColumn("execution_timestamp", F.coalesce("execution_timestamp",
                                                                F.lit(load_ts).cast("timestamp_ntz")))
    feed_like = ledger.withColumn("ingested_at", F.lit(load_ts).cast("timestamp_ntz"))
    tables = {"dim_branches": branches, "dim_customers": customers, "dim_accounts": accounts,
              "transaction_feed": feed_like}
    tables = {k: v.checkpoint() for k, v in tables.items()}
    findings = quality.all_findings(tables, calendar)
    n_findings = findings.count()
    if n_findings:
        raise ValueError(f"synthetic warehouse breaks {n_findings} load rules")
    fact = loading.posted_fact(tables["transaction_feed"]).select(*loading.LOADED_FACT_COLUMNS)
    written = {"dim_branches": tables["dim_branches"], "dim_customers": tables["dim_customers"],
               "dim_accounts": tables["dim_accounts"], "dim_date": calendar, "fact_transactions": fact}
    for name in ("dim_branches", "dim_customers", "dim_accounts", "dim_date", "fact_transactions"):
        wh.overwrite(written[name], name)
    return loading.written_counts(wh, tuple(written))


def seed_synthetic_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    """Seed the synthetic warehouse, shaped like and replacing the given dimensions."""
    land, wh = _with_given(spark, root, "seed")
    like = {name: land.table(name).schema for name in GIVEN_DIMENSIONS}
    return seed_synthetic_warehouse(spark, wh, like=like)


INCREMENTAL_CUTOFF = "2026-07-01 00:00:00"
"""Arrival time splitting the feed into the already-posted ledger and the new batch."""


POSTED_COLUMNS = ["transaction_id", "account_id", "txn_seq", "transaction_type", "amount", "ingested_at", "post_transaction_balance"]


def incremental_balance_posting(wh: Warehouse, arrivals: DataFrame, fact: str = "fact_transactions") -> DataFrame:
    """Post ``arrivals`` after the stored fact and append them to it; returns what was posted.

    Rerunning with the same arrivals posts and appends nothing, since stored transaction ids are
    skipped.
    """
    posted = staged(balances.incremental_posting(wh.table(fact), arrivals), "posted-arrivals")
    wh.append(posted, fact)
    return posted.select(POSTED_COLUMNS)


def incremental_balance_posting_job(spark: SparkSession, root: str, cutoff: str = INCREMENTAL_CUTOFF) -> DataFrame:
    """Store feed rows that arrived before ``cutoff`` with their balances, post the rows that arrived
    since, and check that a rerun adds nothing."""
    land = Landing(spark, root)
    wh = fresh_warehouse(spark, "incremental")
    early = F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")
    wh.overwrite(balances.post_balances(land.feed.where(early)), "fact_transactions")
    posted = incremental_balance_posting(wh, land.feed.where(~early))
    if incremental_balance_posting(wh, land.feed.where(~early)).count():
        raise RuntimeError("rerun of the same batch posted rows twice")
    return posted


class RejectedBatch(ValueError):
    """A batch breaks a load rule, so none of it was stored."""


def append_table(wh: Warehouse, name: str, batch: DataFrame, load_ts: str = LOAD_TS) -> DataFrame:
    """Append ``batch`` to the stored table ``name`` by column name, all of it or nothing.

    An omitted key continues from the largest stored one without gaps, other omitted columns get
    their declared defaults, and columns that the table lacks are an error. One row that breaks a
    load rule, alone or together with stored rows, rejects the whole batch; references are checked
    where the warehouse holds their table. Returns rows_before, rows_appended and rows_after.
    """
    target, rules = wh.table(name), next(rules for rules in RULES.values() if name in (rules.table, TARGET_OF.get(rules.table)))
    extra = [c for c in batch.columns if c not in target.columns]
    if extra:
        raise ValueError(f"{wh.qualified(name)} has no columns {extra}")
    if rules.key not in batch.columns and target.schema[rules.key].dataType == T.LongType():
        batch = assign_surrogate_keys(batch, rules.key, list(batch.columns), after=max_key(target, rules.key))
    filled = staged(quality.apply_defaults(batch, name, load_ts).select(*target.columns), "append-batch")
    parents = {fk.parent: wh.table(fk.parent) for fk in rules.foreign_keys if wh.exists(fk.parent)}
    findings = quality.batch_findings(filled, rules, target, parents)
    broken = findings.groupBy("rule", "column_name").agg(F.sum("n_rows").alias("n")).orderBy("rule", "column_name").collect()
    if broken:
        raise RejectedBatch(f"{wh.qualified(name)}: " + ", ".join(f"{r['n']} rows break {r['rule']}:{r['column_name']}" for r in broken))
    before, appended = target.count(), filled.count()
    wh.append(filled, name)
    return wh.spark.createDataFrame([(name, before, appended, wh.count(name))],
                                    "table_name string, rows_before long, rows_appended long, rows_after long")


def append_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the customers of all accepted signup forms to the stored ones."""
    land, wh = _with_given(spark, root, "append")
    accepted = onboarding.judge_signups(land.signups, land.customers).where(F.size("reasons") == 0)
    return append_table(wh, "dim_customers", accepted.select("full_name", "email", "risk_tier"))


def archive_closed_years_job(spark: SparkSession, root: str, keep_from: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Move everything posted before ``keep_from`` from the ledger to the archive."""
    land, tables = Landing(spark, root), fresh_tables(spark, "archive")
    tables.publish("ledger", {"ledger": [tables.write(land.feed)]})
    return archiving.archive_closed_years(tables, land.calendar, keep_from)


def account_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Dated versions of every account, from its stored values and the records delivered since."""
    land = Landing(spark, root)
    return history.take_in_records(fresh_tables(spark, "history"), land.accounts, land.account_updates)


def transactions_with_past_owner_job(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with the owner, type and status that its account had at the time."""
    land = Landing(spark, root)
    versions = history.take_in_records(fresh_tables(spark, "history"), land.accounts, land.account_updates)
    return history.transactions_with_past_owner(land.feed, versions, land.customers)


def incremental_dashboard_refresh_job(spark: SparkSession, root: str, cutoff: str = INCREMENTAL_CUTOFF) -> DataFrame:
    """Snapshots of everything that arrived before ``cutoff``, brought up to date with what arrived since."""
    land, tables = Landing(spark, root), fresh_tables(spark, "dashboards")
    early = F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")
    dimensions = land.branches, land.accounts, land.customers, land.calendar
    refresh.refresh_from_arrivals(tables, land.feed.where(early), f"before {cutoff}", *dimensions)
    before = refresh.snapshot_controls(tables).select("object_name", F.col("n_rows").alias("rows_before"))
    refresh.refresh_from_arrivals(tables, land.feed.where(~early), f"since {cutoff}", *dimensions)
    return before.join(refresh.snapshot_controls(tables), "object_name").select(
        "object_name", "rows_before", F.col("n_rows").alias("rows_after"), "control_total")


def correct_stored_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the first copy of every transaction, then correct those whose last copy differs."""
    land, tables = Landing(spark, root), fresh_tables(spark, "corrections")
    tables.publish("first copies", {"ledger": [tables.write(corrections.posted_by_sequence(balances.earliest_copies(land.feed)))]})
    return corrections.correct_transactions(tables, land.feed)
