"""Table-building jobs: calendar, synthetic dimensions and ledger, planted patterns, balances,
keys and identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators import generate, keys
from strongroom.operators.calendar import calendar_covering
from strongroom.plans.common import AS_OF, LOAD_TS, SEED, Landing, fresh_warehouse

GHOST_EMAIL = "system.daemon@ops.internal.example"
"""Email of the internal ghost customer."""


def calendar_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension for 2024-2026, widened to cover every execution date of the feed."""
    return calendar_covering(spark, Landing(spark, root).feed.select("execution_timestamp"))


def generate_branches_job(spark: SparkSession, root: str) -> DataFrame:
    """Five synthetic branches shaped like the stored branch dimension."""
    like = Landing(spark, root).branches.schema
    return generate.generate_branches(spark, 5, SEED, like)


def generate_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Fifty synthetic customers shaped like the stored customer dimension."""
    like = Landing(spark, root).customers.schema
    return generate.generate_customers(spark, 50, SEED, LOAD_TS, like)


def generate_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """One synthetic account for every stored customer."""
    return generate.generate_accounts(Landing(spark, root).customers, AS_OF, SEED)


def generate_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten thousand synthetic postings over the stored accounts, branches and the calendar."""
    land = Landing(spark, root)
    return generate.generate_transactions(spark, land.accounts, land.branches, land.calendar, 10_000, SEED)


def ghost_account_job(spark: SparkSession, root: str) -> DataFrame:
    """Add the ghost customer and its account to a warehouse copy of the two dimensions,
    customer first, and describe the two new records."""
    land = Landing(spark, root)
    wh = fresh_warehouse(spark, "ghost")
    wh.overwrite(land.customers, "dim_customers")
    wh.overwrite(land.accounts, "dim_accounts")
    ghost = generate.ghost_records(wh.table("dim_customers"), wh.table("dim_accounts"), AS_OF, GHOST_EMAIL)
    wh.append(generate.ghost_customer_row(ghost, LOAD_TS), "dim_customers")
    wh.append(generate.ghost_account_row(ghost), "dim_accounts")
    return ghost


def inject_pattern_job(spark: SparkSession, root: str) -> DataFrame:
    """Plant a 0.02 withdrawal on a new ghost account at every 500th posting of the feed."""
    land = Landing(spark, root)
    target = keys.max_key(land.accounts, "account_id") + 1
    return generate.inject_pattern(land.feed, target, every=500, txn_type="Withdrawal", amount="0.02")


def sample_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with a branch drawn uniformly from the branch dimension."""
    land = Landing(spark, root)
    return keys.draw_keys(land.feed, land.branches, "branch_id", SEED)


SIGNUP_ORDER = ["submitted_at", "signup_row", "full_name", "email", "risk_tier", "account_type"]
"""Order in which signups receive keys: submission time, then form number; the rest only
separates rows that are not identical."""


def surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """New customer keys for every signup row, continuing after the stored maximum."""
    land = Landing(spark, root)
    after = keys.max_key(land.customers, "customer_id")
    return keys.assign_surrogate_keys(land.signups, "customer_id", SIGNUP_ORDER, after=after)


def row_uuids_job(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable UUID per feed row from its posting sequence."""
    return keys.row_uuids(Landing(spark, root).feed.select("txn_seq"), ["txn_seq"])


def resolve_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored customer key of each signup's exact email."""
    land = Landing(spark, root)
    resolved = keys.resolve_keys(land.signups.select("signup_row", "email"), land.customers, "email", "customer_id")
    return resolved.select("signup_row", "email", "customer_id", "n_matches")


RESOLVE_KEYS_SQL = """
WITH l AS (SELECT email, MIN(customer_id) AS customer_id, COUNT(*) AS n_matches FROM dim_customers
           WHERE email IS NOT NULL GROUP BY email)
SELECT s.signup_row, s.email, l.customer_id, COALESCE(l.n_matches, 0) AS n_matches
FROM customer_signups s LEFT JOIN l ON s.email = l.email
"""
"""DuckDB statement of the natural-key lookup."""

SURROGATE_KEYS_SQL = """
SELECT s.*, CAST((SELECT COALESCE(MAX(customer_id), 0) FROM dim_customers)
       + ROW_NUMBER() OVER (ORDER BY submitted_at, signup_row, full_name NULLS FIRST, email NULLS FIRST,
                            risk_tier NULLS FIRST, account_type NULLS FIRST) AS BIGINT) AS customer_id
FROM customer_signups s
"""
"""DuckDB statement of the signup keys."""


def inject_pattern_sql(target: str = "(SELECT MAX(account_id) + 1 FROM dim_accounts)") -> str:
    """DuckDB statement of the planted pattern."""
    return f"""
SELECT transaction_id, txn_seq,
       CASE WHEN txn_seq % 500 = 0 THEN {target} ELSE account_id END AS account_id,
       branch_id, date_id,
       CASE WHEN txn_seq % 500 = 0 THEN 'Withdrawal' ELSE transaction_type END AS transaction_type,
       CASE WHEN txn_seq % 500 = 0 THEN CAST(0.02 AS DECIMAL(18,2)) ELSE amount END AS amount,
       execution_timestamp, ingested_at
FROM transaction_feed
"""



CALENDAR_DIMENSION_SQL = """
WITH b AS (SELECT LEAST(DATE '2024-01-01', MIN(CAST(execution_timestamp AS DATE))) AS lo,
                  GREATEST(DATE '2026-12-31', MAX(CAST(execution_timestamp AS DATE))) AS hi FROM transaction_feed),
d AS (SELECT CAST(t.d AS DATE) AS full_date FROM b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, strftime(full_date, '%B') AS month_name,
       strftime(full_date, '%A') AS day_of_week, dayofweek(full_date) IN (0, 6) AS is_weekend
FROM d
"""
"""DuckDB statement of the calendar widened to the feed's execution dates."""
