"""Correcting stored transactions that the source delivered again with other values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.money import signed_amount
from strongroom.operators.balances import COPY_ORDER, SEQUENCE_BUCKET, running_sum
from strongroom.session import repeated_hashes, staged
from strongroom.sources.published import PublishedTables

BALANCE = "post_transaction_balance"
_OLD = ("account_id", "transaction_type", "amount")


def posted_by_sequence(ledger: DataFrame) -> DataFrame:
    """The ledger with each account's balance after every transaction, in order of sequence and id."""
    posted = running_sum(ledger.withColumn("moved", signed_amount()), ["account_id"], [F.col("txn_seq").asc_nulls_first(), F.col("transaction_id")],
                         "moved", BALANCE, F.coalesce(F.expr(f"txn_seq div {SEQUENCE_BUCKET}"), F.lit(-1 << 60)))
    return posted.select(*ledger.columns, BALANCE)


def correct_transactions(tables: PublishedTables, deliveries: DataFrame) -> DataFrame:
    """Gives transactions of ``ledger`` the values of their last delivered copy, where these differ.

    The balances of the accounts that lose, gain or keep a corrected transaction are posted anew; all
    others stay. Ledger and balances change in one step, and a second run finds nothing to correct.
    Transactions of which all copies have the same 64-bit digest of their values are passed over early.
    Returns the corrected transactions with their values and balances before and after.
    """
    stored = tables.read("ledger")
    values = [c for c in COPY_ORDER if c != "ingested_at"]
    key = F.xxhash64("transaction_id")
    versions = stored.select("transaction_id", *values).unionByName(deliveries.select("transaction_id", *values)).select(
        key.alias("_hash"), F.xxhash64(*(part for c in values for part in (F.col(c), F.col(c).isNull()))).alias("values"))
    several = repeated_hashes(versions, F.min("values") != F.max("values"))
    last = deliveries.join(several, key == F.col("_hash"), "left_semi").groupBy("transaction_id").agg(F.max(F.struct(*COPY_ORDER)).alias("last"))
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"last.{c}")) for c in values])
    found = staged(stored.join(several, key == F.col("_hash"), "left_semi").join(last, "transaction_id").where(differs), "corrections")
    old = found.select("transaction_id", *(F.col(c).alias(f"old_{c}") for c in _OLD), F.col(BALANCE).alias("old_balance"))
    fixed = found.select("transaction_id", *(F.col(f"last.{c}").alias(c) for c in COPY_ORDER), F.lit(None).cast(stored.schema[BALANCE].dataType).alias(BALANCE))
    if not found.isEmpty():
        touched = staged(found.select(F.explode(F.array("account_id", "last.account_id")).alias("touched")).distinct(), "corrected-accounts")
        ledger = stored.join(found.select("transaction_id"), "transaction_id", "left_anti").unionByName(fixed)
        same = F.col("account_id").eqNullSafe(F.col("touched"))
        anew = tables.write(posted_by_sequence(ledger.join(touched, same, "left_semi").drop(BALANCE)))
        untouched = tables.write(ledger.join(touched, same, "left_anti"))
        fixed = tables.spark.read.parquet(anew)
        tables.publish("corrections", {"ledger": [anew, untouched]})
    return old.join(fixed, "transaction_id").select(
        "transaction_id", *(name for c in _OLD for name in (f"old_{c}", c)), "old_balance", BALANCE)


CORRECTED_TRANSACTIONS_SQL = """
WITH copies AS (SELECT *, ROW_NUMBER() OVER w AS n, COUNT(*) OVER (PARTITION BY transaction_id) AS n_copies FROM transaction_feed
                WINDOW w AS (PARTITION BY transaction_id ORDER BY ingested_at NULLS FIRST, txn_seq NULLS FIRST, account_id NULLS FIRST,
                             branch_id NULLS FIRST, date_id NULLS FIRST, transaction_type NULLS FIRST, amount NULLS FIRST, execution_timestamp NULLS FIRST)),
before AS (SELECT *, SUM(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END) OVER (
               PARTITION BY account_id ORDER BY txn_seq, transaction_id ROWS UNBOUNDED PRECEDING) AS balance FROM copies WHERE n = 1),
after AS (SELECT *, SUM(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END) OVER (
               PARTITION BY account_id ORDER BY txn_seq, transaction_id ROWS UNBOUNDED PRECEDING) AS balance FROM copies WHERE n = n_copies)
SELECT transaction_id, b.account_id AS old_account_id, a.account_id, b.transaction_type AS old_transaction_type, a.transaction_type,
       b.amount AS old_amount, a.amount, CAST(b.balance AS DECIMAL(28,2)) AS old_balance, CAST(a.balance AS DECIMAL(28,2)) AS post_transaction_balance
FROM before b JOIN after a USING (transaction_id)
WHERE ROW(b.txn_seq, b.account_id, b.branch_id, b.date_id, b.transaction_type, b.amount, b.execution_timestamp) IS DISTINCT FROM
      ROW(a.txn_seq, a.account_id, a.branch_id, a.date_id, a.transaction_type, a.amount, a.execution_timestamp)
"""
"""DuckDB statement of the corrected transactions."""
