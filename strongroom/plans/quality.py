"""Data-quality jobs over the landing tables: conforming, defaults and every load rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators import loading, quality
from strongroom.operators.balances import post_balances
from strongroom.plans.common import LOAD_TS, Landing

CHECKED_TABLES = ("dim_customers", "dim_branches", "dim_accounts", "transaction_feed")


def landing_tables(land: Landing) -> dict[str, DataFrame]:
    return {name: land.table(name) for name in CHECKED_TABLES}


def conform_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows shaped to the fact schema."""
    return quality.conform_types(Landing(spark, root).feed)


def apply_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    """Signups as customer records with the declared defaults for what they omit."""
    signups = Landing(spark, root).signups.select("signup_row", "full_name", "email", "risk_tier")
    filled = quality.apply_defaults(signups, "dim_customers", LOAD_TS, keep=("signup_row",))
    return filled.select("signup_row", "full_name", "email", "risk_tier", "created_at")


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in required columns."""
    return quality.check_not_null(landing_tables(Landing(spark, root)))


def check_posted_balances_job(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose balance after posting is missing or does not fit the fact."""
    return loading.posted_balance_findings(post_balances(Landing(spark, root).feed))


def check_primary_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated primary keys."""
    return quality.check_primary_key(landing_tables(Landing(spark, root)))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated emails and branch codes."""
    return quality.check_unique(landing_tables(Landing(spark, root)))


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """References without a parent row."""
    land = Landing(spark, root)
    tables = landing_tables(land)
    parents = {n: tables[n] for n in ("dim_customers", "dim_accounts", "dim_branches")}
    parents["dim_date"] = land.calendar
    return quality.check_foreign_keys(tables, parents)


def check_value_limits_job(spark: SparkSession, root: str) -> DataFrame:
    """Text over its length and money over its digits."""
    return quality.check_value_limits(landing_tables(Landing(spark, root)))


def data_quality_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per table, rule and column with findings."""
    land = Landing(spark, root)
    return quality.data_quality_scorecard(landing_tables(land), land.calendar)


_CAL = """(SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id
           FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d))"""

CHECK_NOT_NULL_SQL = """
WITH n AS (
  SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value FROM dim_customers WHERE customer_id IS NULL
  UNION ALL SELECT 'dim_customers', 'full_name', CAST(customer_id AS VARCHAR) FROM dim_customers WHERE full_name IS NULL
  UNION ALL SELECT 'dim_customers', 'email', CAST(customer_id AS VARCHAR) FROM dim_customers WHERE email IS NULL
  UNION ALL SELECT 'dim_branches', 'branch_id', CAST(branch_id AS VARCHAR) FROM dim_branches WHERE branch_id IS NULL
  UNION ALL SELECT 'dim_branches', 'branch_code', CAST(branch_id AS VARCHAR) FROM dim_branches WHERE branch_code IS NULL
  UNION ALL SELECT 'dim_branches', 'region', CAST(branch_id AS VARCHAR) FROM dim_branches WHERE region IS NULL
  UNION ALL SELECT 'dim_branches', 'city', CAST(branch_id AS VARCHAR) FROM dim_branches WHERE city IS NULL
  UNION ALL SELECT 'dim_accounts', 'account_id', CAST(account_id AS VARCHAR) FROM dim_accounts WHERE account_id IS NULL
  UNION ALL SELECT 'dim_accounts', 'account_type', CAST(account_id AS VARCHAR) FROM dim_accounts WHERE account_type IS NULL
  UNION ALL SELECT 'dim_accounts', 'opened_date', CAST(account_id AS VARCHAR) FROM dim_accounts WHERE opened_date IS NULL
  UNION ALL SELECT 'transaction_feed', 'transaction_id', transaction_id FROM transaction_feed WHERE transaction_id IS NULL
  UNION ALL SELECT 'transaction_feed', 'transaction_type', transaction_id FROM transaction_feed WHERE transaction_type IS NULL
  UNION ALL SELECT 'transaction_feed', 'amount', transaction_id FROM transaction_feed WHERE amount IS NULL)
SELECT table_name, 'not_null' AS rule, column_name, key_value, COUNT(*) AS n_rows
FROM n GROUP BY table_name, column_name, key_value
"""
"""DuckDB statement of the not-null rule."""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'dim_customers' AS table_name, 'primary_key' AS rule, 'customer_id' AS column_name,
       CAST(customer_id AS VARCHAR) AS key_value, COUNT(*) AS n_rows
FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_branches', 'primary_key', 'branch_id', CAST(branch_id AS VARCHAR), COUNT(*)
FROM dim_branches WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_accounts', 'primary_key', 'account_id', CAST(account_id AS VARCHAR), COUNT(*)
FROM dim_accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING COUNT(*) > 1
UNION ALL SELECT 'transaction_feed', 'primary_key', 'transaction_id', transaction_id, COUNT(*)
FROM transaction_feed WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1
"""
"""DuckDB statement of the primary-key rule."""

CHECK_UNIQUE_SQL = """
SELECT 'dim_customers' AS table_name, 'unique' AS rule, 'email' AS column_name, email AS key_value, COUNT(*) AS n_rows
FROM dim_customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_branches', 'unique', 'branch_code', branch_code, COUNT(*)
FROM dim_branches WHERE branch_code IS NOT NULL GROUP BY branch_code HAVING COUNT(*) > 1
"""
"""DuckDB statement of the unique rule."""

CHECK_FOREIGN_KEYS_SQL = f"""
SELECT 'dim_accounts' AS table_name, 'foreign_key' AS rule, 'customer_id' AS column_name,
       CAST(customer_id AS VARCHAR) AS key_value, COUNT(*) AS n_rows
FROM dim_accounts WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL SELECT 'transaction_feed', 'foreign_key', 'account_id', CAST(account_id AS VARCHAR), COUNT(*)
FROM transaction_feed WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM dim_accounts WHERE account_id IS NOT NULL)
GROUP BY account_id
UNION ALL SELECT 'transaction_feed', 'foreign_key', 'branch_id', CAST(branch_id AS VARCHAR), COUNT(*)
FROM transaction_feed WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM dim_branches WHERE branch_id IS NOT NULL)
GROUP BY branch_id
UNION ALL SELECT 'transaction_feed', 'foreign_key', 'date_id', CAST(date_id AS VARCHAR), COUNT(*)
FROM transaction_feed WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM {_CAL})
GROUP BY date_id
"""
"""DuckDB statement of the foreign-key rule."""

_LIMITS = [("dim_customers", "customer_id", "full_name", 100), ("dim_customers", "customer_id", "email", 150),
           ("dim_customers", "customer_id", "risk_tier", 20), ("dim_branches", "branch_id", "branch_code", 20),
           ("dim_branches", "branch_id", "region", 50), ("dim_branches", "branch_id", "city", 50),
           ("dim_accounts", "account_id", "account_type", 30),
           ("transaction_feed", "transaction_id", "transaction_type", 30)]

CHECK_VALUE_LIMITS_SQL = "WITH v AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'length' AS rule, '{c}' AS column_name, CAST({k} AS VARCHAR) AS key_value "
    f"FROM {t} WHERE length(rtrim({c}, ' ')) > {n}" for t, k, c, n in _LIMITS
) + """
  UNION ALL SELECT 'transaction_feed', 'numeric_overflow', 'amount', transaction_id FROM transaction_feed
  WHERE abs(amount) >= 10000000000000)
SELECT table_name, rule, column_name, key_value, COUNT(*) AS n_rows FROM v GROUP BY ALL
"""
"""DuckDB statement of the value-limit rules."""

DATA_QUALITY_SCORECARD_SQL = f"""
WITH f AS (SELECT * FROM ({CHECK_NOT_NULL_SQL}) UNION ALL SELECT * FROM ({CHECK_PRIMARY_KEY_SQL})
           UNION ALL SELECT * FROM ({CHECK_UNIQUE_SQL}) UNION ALL SELECT * FROM ({CHECK_FOREIGN_KEYS_SQL})
           UNION ALL SELECT * FROM ({CHECK_VALUE_LIMITS_SQL})),
s AS (SELECT 'dim_customers' AS table_name, COUNT(*) AS total_rows FROM dim_customers
      UNION ALL SELECT 'dim_branches', COUNT(*) FROM dim_branches
      UNION ALL SELECT 'dim_accounts', COUNT(*) FROM dim_accounts
      UNION ALL SELECT 'transaction_feed', COUNT(*) FROM transaction_feed)
SELECT f.table_name, f.rule, f.column_name, COUNT(*) AS n_findings, CAST(SUM(f.n_rows) AS BIGINT) AS n_rows, s.total_rows
FROM f JOIN s ON f.table_name = s.table_name GROUP BY f.table_name, f.rule, f.column_name, s.total_rows
"""
"""DuckDB statement of the scorecard."""

CONFORM_TYPES_SQL = """
SELECT transaction_id, account_id, branch_id, date_id, transaction_type,
       TRY_CAST(amount AS DECIMAL(15,2)) AS amount, execution_timestamp, txn_seq
FROM transaction_feed
"""
"""DuckDB statement of the conformed fact rows."""

APPLY_DEFAULTS_SQL = f"""
SELECT signup_row, full_name, email, risk_tier, TIMESTAMP '{LOAD_TS}' AS created_at FROM customer_signups
"""
"""DuckDB statement of the defaulted signups."""
