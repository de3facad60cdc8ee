"""Repeated deliveries and dispute cases.

The feed can deliver one transaction several times: exact replays, later redeliveries, and a
few copies that disagree. Each operator here reduces copies with partial aggregates (``min`` of a
struct, ``min``/``max``), so even one transaction delivered a huge number of times never gathers in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.balances import COPY_ORDER_SQL, earliest_copies, first_copy

FEED_COLUMNS = ["transaction_id", "txn_seq", "account_id", "branch_id", "date_id", "transaction_type", "amount",
                "execution_timestamp", "ingested_at"]


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """One row per transaction_id from its earliest-arriving copy, with the number of copies and
    whether copies differ in any column but ``ingested_at``.

    Copies disagree on a column when its minimum and maximum differ, or when some copies have it
    NULL and others not.
    """
    compared = [c for c in feed.columns if c not in ("transaction_id", "ingested_at")]
    first = first_copy([c for c in feed.columns if c != "transaction_id"])
    aggs = [first.alias("_first"), F.count(F.lit(1)).alias("n_copies")]
    for c in compared:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_nn_{c}")]
    g = feed.groupBy("transaction_id").agg(*aggs)
    differs = F.lit(False)
    for c in compared:
        mixed_nulls = (F.col(f"_nn_{c}") > 0) & (F.col(f"_nn_{c}") < F.col("n_copies"))
        differs = differs | mixed_nulls | (F.col(f"_lo_{c}") != F.col(f"_hi_{c}"))
    return g.select(
        "transaction_id", *[F.col(f"_first.{c}").alias(c) for c in feed.columns if c != "transaction_id"],
        "n_copies", F.coalesce(differs, F.lit(False)).alias("conflicting"),
    ).select(*FEED_COLUMNS, "n_copies", "conflicting")


DEDUPLICATE_DELIVERIES_SQL = f"""
WITH f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY {COPY_ORDER_SQL}) AS rn,
                  COUNT(*) OVER (PARTITION BY transaction_id) AS n_copies FROM transaction_feed),
d AS (SELECT transaction_id, COUNT(DISTINCT (txn_seq, account_id, branch_id, date_id, transaction_type, amount,
                                             execution_timestamp)) AS n_versions
      FROM transaction_feed GROUP BY transaction_id)
SELECT f.transaction_id, f.txn_seq, f.account_id, f.branch_id, f.date_id, f.transaction_type, f.amount,
       f.execution_timestamp, f.ingested_at, f.n_copies, d.n_versions > 1 AS conflicting
FROM f JOIN d ON f.transaction_id = d.transaction_id WHERE f.rn = 1
"""
"""DuckDB statement of the deduplicated deliveries."""


def dispute_case_matching(cases: DataFrame, feed: DataFrame) -> DataFrame:
    """Each dispute case with its transaction (the earliest copy with that exact id) and whether
    the case's account disagrees with the transaction's. Only feed rows of disputed ids are
    reduced to their earliest copy."""
    disputed = feed.join(cases.select("transaction_id").distinct(), "transaction_id", "left_semi")
    txn = earliest_copies(disputed).select(
        "transaction_id", F.col("account_id").alias("txn_account_id"), "amount", "transaction_type",
        F.lit(True).alias("_m"),
    )
    joined = cases.join(txn, "transaction_id", "left")
    mismatch = F.when(
        F.col("account_id").isNotNull() & F.col("txn_account_id").isNotNull(),
        F.col("account_id") != F.col("txn_account_id"),
    )
    return joined.select(
        "case_id", "transaction_id", F.coalesce("_m", F.lit(False)).alias("matched"), "txn_account_id",
        "amount", "transaction_type", mismatch.alias("account_mismatch"), "outcome",
    )


DISPUTE_CASE_MATCHING_SQL = f"""
WITH e AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY {COPY_ORDER_SQL}) AS rn
                          FROM transaction_feed) WHERE rn = 1)
SELECT c.case_id, c.transaction_id, e.transaction_id IS NOT NULL AS matched, e.account_id AS txn_account_id,
       e.amount, e.transaction_type,
       CASE WHEN c.account_id IS NOT NULL AND e.account_id IS NOT NULL THEN c.account_id <> e.account_id END
         AS account_mismatch,
       c.outcome
FROM dispute_cases c LEFT JOIN e ON c.transaction_id = e.transaction_id
"""
"""DuckDB statement of the case matching."""


def dispute_rate_by_branch(feed: DataFrame, branches: DataFrame, cases: DataFrame) -> DataFrame:
    """Per branch with transactions: distinct transactions (placed at the branch of their
    earliest copy), how many are disputed, how many confirmed as fraud, and the two rates."""
    txn = earliest_copies(feed).select("transaction_id", "branch_id")
    flags = cases.groupBy("transaction_id").agg(
        F.lit(1).alias("disputed"), F.max(F.when(F.col("outcome") == "fraud", 1).otherwise(0)).alias("fraud")
    )
    per_txn = txn.join(branches.select("branch_id", "branch_code"), "branch_id").join(flags, "transaction_id", "left")
    g = per_txn.groupBy("branch_id", "branch_code").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.coalesce(F.sum("disputed"), F.lit(0)).cast("long").alias("n_disputed"),
        F.coalesce(F.sum("fraud"), F.lit(0)).cast("long").alias("n_fraud"),
    )
    return g.withColumn("dispute_rate", F.col("n_disputed") / F.col("n_transactions")).withColumn(
        "fraud_rate", F.col("n_fraud") / F.col("n_transactions")
    )


DISPUTE_RATE_BY_BRANCH_SQL = f"""
WITH e AS (SELECT * FROM (SELECT transaction_id, branch_id,
                                 ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY {COPY_ORDER_SQL}) AS rn
                          FROM transaction_feed) WHERE rn = 1),
k AS (SELECT transaction_id, MAX(CASE WHEN outcome = 'fraud' THEN 1 ELSE 0 END) AS fraud
      FROM dispute_cases GROUP BY transaction_id),
t AS (SELECT b.branch_id, b.branch_code, k.transaction_id IS NOT NULL AS disputed, COALESCE(k.fraud, 0) AS fraud
      FROM e JOIN dim_branches b ON e.branch_id = b.branch_id LEFT JOIN k ON e.transaction_id = k.transaction_id)
SELECT branch_id, branch_code, COUNT(*) AS n_transactions,
       CAST(SUM(CASE WHEN disputed THEN 1 ELSE 0 END) AS BIGINT) AS n_disputed, CAST(SUM(fraud) AS BIGINT) AS n_fraud,
       SUM(CASE WHEN disputed THEN 1 ELSE 0 END) / CAST(COUNT(*) AS DOUBLE) AS dispute_rate,
       SUM(fraud) / CAST(COUNT(*) AS DOUBLE) AS fraud_rate
FROM t GROUP BY branch_id, branch_code
"""
"""DuckDB statement of the dispute rates."""
