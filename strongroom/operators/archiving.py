"""Moving closed years out of the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.money import signed_amount
from strongroom.schemas import SUM_MONEY
from strongroom.sources.published import PublishedTables


def archive_closed_years(tables: PublishedTables, calendar: DataFrame, keep_from: dt.date) -> DataFrame:
    """Moves the rows of ``ledger`` posted on a calendar day before ``keep_from`` to ``archive``.

    ``carried_balances`` takes up what they add to each account's balance, so that it can go on
    without them. Rows without a day or with an impossible one stay. Ledger, archive and balances
    change in one step; running again moves only what has become due since. Returns for every
    account, and for rows without one, how many rows lie where and both balances.
    """
    ledger, folders = tables.read("ledger"), tables.folders()
    closed = calendar.where(F.col("full_date") < F.lit(keep_from)).select("date_id", F.lit(True).alias("closed"))
    if not ledger.join(F.broadcast(closed), "date_id", "left_semi").isEmpty():
        split = tables.write(ledger.join(F.broadcast(closed), "date_id", "left").withColumn(
            "closed", F.coalesce("closed", F.lit(False))).select(*ledger.columns, "closed"), partition_by="closed")
        moved, kept = f"{split}/closed=true", f"{split}/closed=false"
        if ledger.join(F.broadcast(closed), "date_id", "left_anti").isEmpty():
            kept = tables.write(ledger.limit(0))
        carried = tables.spark.read.parquet(moved).groupBy("account_id").agg(
            F.count(F.lit(1)).alias("n_archived"), F.sum(signed_amount()).cast(SUM_MONEY).alias("carried_balance"))
        if "carried_balances" in folders:
            carried = carried.unionByName(tables.read("carried_balances")).groupBy("account_id").agg(
                F.sum("n_archived").alias("n_archived"), F.sum("carried_balance").cast(SUM_MONEY).alias("carried_balance"))
        tables.publish(f"archive before {keep_from}", {
            "ledger": [kept], "archive": [*folders.get("archive", []), moved], "carried_balances": [tables.write(carried)]})
    return account_balances(tables)


def account_balances(tables: PublishedTables) -> DataFrame:
    """Archived and kept rows of every account, its carried balance and the one after all its rows."""
    zero = F.lit(0).cast(SUM_MONEY)
    kept = tables.read("ledger").groupBy("account_id").agg(F.count(F.lit(1)).alias("n_kept"), F.sum(signed_amount()).alias("balance")).select(
        "account_id", F.lit(0).cast("long").alias("n_archived"), "n_kept", zero.alias("carried_balance"), "balance")
    if "carried_balances" in tables.folders():
        kept = kept.unionByName(tables.read("carried_balances").select(
            "account_id", "n_archived", F.lit(0).cast("long").alias("n_kept"), "carried_balance", F.col("carried_balance").alias("balance")))
    return kept.groupBy("account_id").agg(
        F.sum("n_archived").alias("n_archived"), F.sum("n_kept").alias("n_kept"),
        F.sum("carried_balance").cast(SUM_MONEY).alias("carried_balance"), F.sum("balance").cast(SUM_MONEY).alias("final_balance"))


ACCOUNT_BALANCES_SQL = """
WITH days AS (SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id
              FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(day)),
rows AS (SELECT account_id, date_id IS NOT NULL AND date_id IN (SELECT date_id FROM days) AS archived,
                CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END AS moved FROM transaction_feed)
SELECT account_id, COUNT(*) FILTER (WHERE archived) AS n_archived, COUNT(*) FILTER (WHERE NOT archived) AS n_kept,
       CAST(COALESCE(SUM(moved) FILTER (WHERE archived), 0) AS DECIMAL(28,2)) AS carried_balance,
       CAST(SUM(moved) AS DECIMAL(28,2)) AS final_balance
FROM rows GROUP BY account_id
"""
"""DuckDB statement of the balances after archiving everything before 2026."""
