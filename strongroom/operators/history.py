"""The past of accounts: dated versions built from delivered records, and what was true at a transaction's time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.session import staged
from strongroom.sources.published import PublishedTables

TRACKED = ("customer_id", "account_type", "is_active", "opened_date")
"""Columns whose change opens a new version."""


def account_versions(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """Versions of every account: its stored values, then each delivered record that changes them.

    Records apply by ``delivered_at``, then ``delivery_id``; identical copies count once. The first
    version always held (``valid_from`` is NULL); an account that is not stored begins with its first record.
    """
    known = accounts.select("account_id", *TRACKED, F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(0).cast("long").alias("place"))
    delivered = records.distinct().select("account_id", *TRACKED, F.col("delivered_at").alias("valid_from"), F.col("delivery_id").alias("place"))
    order = Window.partitionBy("account_id").orderBy(F.col("valid_from").asc_nulls_first(), "place")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in TRACKED])
    is_first = F.row_number().over(order) == 1
    changes = known.unionByName(delivered).select("*", is_first.alias("is_first"), same.alias("same")).where("is_first OR NOT same").withColumn(
        "valid_from", F.when(~F.col("is_first"), F.col("valid_from")))
    return changes.select(
        "account_id", F.row_number().over(order).cast("int").alias("version"), *TRACKED, "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def take_in_records(tables: PublishedTables, accounts: DataFrame, records: DataFrame) -> DataFrame:
    """Adds delivered records to the stored ``account_history`` and returns it.

    Only the accounts that new records name are built anew, from all their records, so records may
    arrive late or in several deliveries. Records taken in before change nothing.
    """
    folders = tables.folders()
    new = records.distinct()
    if "account_records" in folders:
        new = new.join(tables.read("account_records").select("delivery_id"), "delivery_id", "left_anti").select(records.columns)
        if new.isEmpty():
            return tables.read("account_history")
    path = tables.write(new)
    added, every = tables.spark.read.parquet(path), [*folders.get("account_records", []), path]
    if "account_history" in folders:
        touched = staged(added.select("account_id").distinct(), "touched-accounts")
        versions = account_versions(accounts.join(touched, "account_id", "left_semi"),
                                    tables.spark.read.parquet(*every).join(touched, "account_id", "left_semi"))
        versions = versions.unionByName(tables.read("account_history").join(touched, "account_id", "left_anti"))
    else:
        versions = account_versions(accounts, added)
    tables.publish("account records", {"account_records": every, "account_history": [tables.write(versions)]})
    return tables.read("account_history")


def transactions_with_past_owner(fact: DataFrame, versions: DataFrame, customers: DataFrame) -> DataFrame:
    """Every transaction with the version of its account that held when it executed.

    Without an execution time, an account or a version of it, the version's columns are NULL. Owners
    join the stored versions first, so the transactions meet one plain table in one join, in which
    Spark can split the rows of a busy account.
    """
    owned = staged(versions.join(customers.select("customer_id", "full_name"), "customer_id", "left").select(
        F.col("account_id").alias("owned_id"), "version", "customer_id", "full_name", "account_type", "is_active", "valid_from", "valid_to"),
        "owned-versions")
    at = F.col("execution_timestamp")
    held = (F.col("account_id") == F.col("owned_id")) & at.isNotNull() & (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return fact.join(owned, held, "left").select(
        "transaction_id", "account_id", "execution_timestamp", "transaction_type", "amount", "version", "customer_id", "full_name",
        "account_type", "is_active")


ACCOUNT_HISTORY_SQL = """
WITH records AS (SELECT account_id, customer_id, account_type, is_active, opened_date, CAST(NULL AS TIMESTAMP) AS since, 0 AS place FROM dim_accounts
                 UNION ALL SELECT DISTINCT account_id, customer_id, account_type, is_active, opened_date, delivered_at, delivery_id FROM account_updates),
compared AS (SELECT *, ROW_NUMBER() OVER w AS n, LAG(ROW(customer_id, account_type, is_active, opened_date)) OVER w AS earlier
             FROM records WINDOW w AS (PARTITION BY account_id ORDER BY since NULLS FIRST, place)),
changes AS (SELECT *, CASE WHEN n > 1 THEN since END AS valid_from FROM compared
            WHERE n = 1 OR ROW(customer_id, account_type, is_active, opened_date) IS DISTINCT FROM earlier)
SELECT account_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, customer_id, account_type, is_active, opened_date, valid_from,
       LEAD(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY account_id ORDER BY n)
"""
"""DuckDB statement of the account versions."""

TRANSACTIONS_WITH_PAST_OWNER_SQL = f"""
WITH versions AS ({ACCOUNT_HISTORY_SQL})
SELECT f.transaction_id, f.account_id, f.execution_timestamp, f.transaction_type, f.amount, v.version, v.customer_id, c.full_name,
       v.account_type, v.is_active
FROM transaction_feed f
LEFT JOIN versions v ON v.account_id = f.account_id AND f.execution_timestamp >= COALESCE(v.valid_from, TIMESTAMP '0001-01-01')
                    AND f.execution_timestamp < COALESCE(v.valid_to, TIMESTAMP '9999-12-31')
LEFT JOIN dim_customers c ON c.customer_id = v.customer_id
"""
"""DuckDB statement of the transactions with the owner of their time."""
