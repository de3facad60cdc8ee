"""Keeping the dashboard snapshots current from newly arrived transactions.

Beside the snapshots lie the sums they rest on: count and amount per account, and signed amount per
account and moment. Arrivals are added to these, and only accounts that they name are looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.balances import balances_at_rows, moment_sums, owner_names
from strongroom.operators.reports import account_totals, daily_branch_activity
from strongroom.schemas import SNAPSHOTS, SUM_MONEY
from strongroom.session import staged
from strongroom.sources.published import PublishedTables

CONTROLS = {"mvw_daily_branch_activity": "net_daily_flow", "mvw_transaction_anomalies": "amount",
            "mvw_rolling_balances": "calculated_rolling_balance"}
"""The column of each snapshot whose sum is its control total."""


def _added(before: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Both tables' rows with the columns beside ``keys`` added up."""
    return before.unionByName(new).groupBy(*keys).agg(
        *(F.sum(c).cast(new.schema[c].dataType).alias(c) for c in new.columns if c not in keys)).select(new.columns)


def _refreshed_balances(stored: DataFrame | None, new: DataFrame, moments: DataFrame, owners: DataFrame) -> DataFrame:
    """Running balances with the new rows; stored ones of their accounts get new balances from ``moments``."""
    columns = ["account_id", "full_name", "execution_timestamp", "transaction_type", "amount", "owners"]
    touched = staged(new.select("account_id").distinct(), "touched-accounts")
    rows = new.join(owners, "account_id").select(columns)
    if stored is not None:
        counts = owners.select("account_id", "owners").distinct()
        rows = rows.unionByName(stored.join(touched, "account_id", "left_semi").join(counts, "account_id").select(columns))
    balances = balances_at_rows(rows, moments.join(touched, "account_id", "left_semi")).select(
        *columns[:-1], (F.col("balance") * F.col("owners")).cast(SUM_MONEY).alias("calculated_rolling_balance"))
    return balances if stored is None else balances.unionByName(stored.join(touched, "account_id", "left_anti"))


_FLAGGED = ["transaction_id", "account_id", "transaction_type", "amount", "execution_timestamp"]


def _refreshed_flags(tables: PublishedTables, new: DataFrame, totals: DataFrame, factor: int) -> DataFrame:
    """Transactions above ``factor`` times their account's mean, by the new ``totals``.

    Flagged rows and new ones are judged again. Of the other stored rows only those can have become
    anomalous whose account's mean fell.
    """
    def above(n: str, total: str) -> Column:
        return F.col("amount") * F.col(n).cast("decimal(20,0)") > F.lit(factor).cast("decimal(20,0)") * F.col(total)

    rows = new.select(_FLAGGED)
    if "flagged" not in tables.folders():
        return rows.join(totals, "account_id").where(above("n", "total")).select(_FLAGGED)
    before = tables.read("account_totals").select("account_id", F.col("n").alias("n_old"), F.col("total").alias("total_old"))
    fell = staged(totals.join(before, "account_id").where(F.col("total") * F.col("n_old") < F.col("total_old") * F.col("n")), "lower-means")
    missed = tables.read("ledger").select(_FLAGGED).join(fell, "account_id").where(above("n", "total") & ~above("n_old", "total_old"))
    judged = rows.unionByName(tables.read("flagged")).join(totals, "account_id").where(above("n", "total"))
    return judged.select(_FLAGGED).unionByName(missed.select(_FLAGGED))


def refresh_from_arrivals(tables: PublishedTables, arrivals: DataFrame, label: str, branches: DataFrame, accounts: DataFrame,
                          customers: DataFrame, calendar: DataFrame, factor: int = 3) -> None:
    """Adds ``arrivals`` to ``ledger`` and brings the three snapshots up to date with it.

    The snapshots then hold what their reports give over the whole ledger, in whatever order and
    number of batches it arrived. ``label`` names the delivery: one that was taken in changes nothing.
    """
    if tables.done(label):
        return
    folders, arrived = tables.folders(), tables.write(arrivals)
    new = tables.spark.read.parquet(arrived)
    named = new.where("account_id IS NOT NULL")

    def merged(name: str, fresh: DataFrame, keys: list[str]) -> DataFrame:
        return staged(_added(tables.read(name), fresh, keys) if name in folders else fresh, name.replace("_", "-"))

    activity = merged("mvw_daily_branch_activity", daily_branch_activity(new, branches, calendar), ["full_date", "branch_code", "region"])
    totals = merged("account_totals", account_totals(named), ["account_id"])
    moments = merged("moment_sums", moment_sums(named), ["account_id", "execution_timestamp"])
    owners = owner_names(accounts, customers)
    balances = _refreshed_balances(tables.read("mvw_rolling_balances") if folders else None, named, moments, owners)
    flagged = staged(_refreshed_flags(tables, named, totals, factor), "flagged")
    means = totals.select("account_id", (F.col("total").cast("double") / F.col("n")).alias("avg_transaction_size"))
    owned = staged(accounts.select("account_id", "account_type", "customer_id").join(customers.select("customer_id", "full_name"), "customer_id").join(
        means, "account_id").drop("customer_id"), "anomaly-owners")
    anomalies = flagged.join(owned, "account_id").select(
        "transaction_id", "full_name", "account_type", "transaction_type", "amount", "avg_transaction_size", "execution_timestamp")
    fresh = {"mvw_daily_branch_activity": activity, "mvw_transaction_anomalies": anomalies, "mvw_rolling_balances": balances,
             "account_totals": totals, "moment_sums": moments, "flagged": flagged}
    tables.publish(label, {"ledger": [*folders.get("ledger", []), arrived], **{name: [tables.write(df)] for name, df in fresh.items()}})


def snapshot_controls(tables: PublishedTables) -> DataFrame:
    """Rows and control total of every snapshot."""
    parts = [tables.read(name).agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(CONTROLS[name]), F.lit(0)).cast("decimal(38,2)").alias("control_total"))
             .select(F.lit(name).alias("object_name"), "n_rows", "control_total") for name in SNAPSHOTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
