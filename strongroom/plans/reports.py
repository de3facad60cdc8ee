"""Report jobs over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators import activity, balances, deliveries, extracts, reports, sketches, transfers
from strongroom.plans.common import SEED, Landing, reports_warehouse
from strongroom.plans.warehouse import SALAMI_VIEW_SQL
from strongroom.session import new_run_dir


def _snapshot(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Stores the rows in a folder of their own, then points ``strongroom_reports.<name>`` at it.

    Readers see the old snapshot until the new one is complete."""
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    reports_warehouse(spark).create_view(name, f"SELECT * FROM parquet.`{path}`")
    return reports_warehouse(spark).table(name)


def daily_branch_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily cash-flow matrix per branch, stored as the ``mvw_daily_branch_activity`` snapshot."""
    land = Landing(spark, root)
    df = reports.daily_branch_activity(land.feed, land.branches, land.calendar)
    return _snapshot(spark, "mvw_daily_branch_activity", df)


def transaction_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Transactions above three times their account's mean, stored as a snapshot."""
    land = Landing(spark, root)
    df = reports.transaction_anomalies(land.feed, land.accounts, land.customers)
    return _snapshot(spark, "mvw_transaction_anomalies", df)


def rolling_balances_job(spark: SparkSession, root: str) -> DataFrame:
    """Time-ordered running balance per account, stored as a snapshot."""
    land = Landing(spark, root)
    df = balances.rolling_balances(land.feed, land.accounts, land.customers)
    return _snapshot(spark, "mvw_rolling_balances", df)


def salami_slicing_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Salami-slicing alerts, read through the live view ``strongroom_reports.vw_salami_slicing_alerts``."""
    feed = f"parquet.`{root.rstrip('/')}/transaction_feed.parquet`"
    reports_warehouse(spark).create_view("vw_salami_slicing_alerts", SALAMI_VIEW_SQL.format(fact=feed))
    return reports_warehouse(spark).table("vw_salami_slicing_alerts")


def account_averages_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean amount per account, the anomaly baseline."""
    return reports.account_averages(Landing(spark, root).feed)


def account_velocity_job(spark: SparkSession, root: str) -> DataFrame:
    """Count and spread of amounts per account, the alert profile."""
    return reports.account_velocity(Landing(spark, root).feed)


def balance_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose posted and time-ordered final balances disagree."""
    return balances.balance_reconciliation(Landing(spark, root).feed)


def account_monthly_statements_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statements per account."""
    land = Landing(spark, root)
    return balances.account_monthly_statements(land.feed, land.accounts, land.calendar)


def branch_activity_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cash flow per region and overall."""
    land = Landing(spark, root)
    return reports.branch_activity_by_month(land.feed, land.branches, land.calendar)


def weekend_volume_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekend against weekday volume per region and month."""
    land = Landing(spark, root)
    return reports.weekend_volume(land.feed, land.branches, land.calendar)


def account_type_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly flow per account type."""
    land = Landing(spark, root)
    return reports.account_type_flow(land.feed, land.accounts, land.calendar)


def top_branches_by_net_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten branches with the largest net inflow per month."""
    land = Landing(spark, root)
    return reports.top_branches_by_net_flow(land.feed, land.branches, land.calendar)


def nonstandard_transaction_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Type spellings outside the known four."""
    return reports.nonstandard_transaction_types(Landing(spark, root).feed)


def transactions_before_opening_job(spark: SparkSession, root: str) -> DataFrame:
    """Postings before account opening or on closed accounts."""
    land = Landing(spark, root)
    return reports.transactions_before_opening(land.feed, land.accounts, land.calendar)


def customer_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per customer."""
    land = Landing(spark, root)
    return reports.customer_summary(land.feed, land.accounts, land.customers)


def alerts_by_risk_tier_job(spark: SparkSession, root: str) -> DataFrame:
    """Anomalies and alerts per risk tier."""
    land = Landing(spark, root)
    return reports.alerts_by_risk_tier(land.feed, land.accounts, land.customers)


def post_balances_job(spark: SparkSession, root: str) -> DataFrame:
    """The feed with the balance after each posting, in sequence order."""
    return balances.post_balances(Landing(spark, root).feed)


def hourly_account_velocity_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows and amounts per account and clock hour."""
    return activity.hourly_account_velocity(Landing(spark, root).feed)


def account_burst_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of at least five transactions without a gap over thirty minutes."""
    return activity.account_burst_sessions(Landing(spark, root).feed)


def late_arrival_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delays per execution day."""
    return activity.late_arrival_report(Landing(spark, root).feed)


def approx_distinct_accounts_by_branch_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts per branch and month."""
    land = Landing(spark, root)
    return sketches.approx_distinct_accounts_by_branch(land.feed, land.branches, land.calendar)


def approx_amount_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount quantiles per transaction type."""
    return sketches.approx_amount_quantiles(Landing(spark, root).feed)


def heavy_hitter_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts carrying at least one percent of all transactions."""
    return sketches.heavy_hitter_accounts(Landing(spark, root).feed)


def stratified_transaction_sample_job(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable one-percent sample within every branch."""
    return sketches.stratified_sample(Landing(spark, root).feed, 0.01, seed=SEED)


def deduplicate_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction from its earliest copy, flagging disagreeing copies."""
    return deliveries.deduplicate_deliveries(Landing(spark, root).feed)


def dispute_case_matching_job(spark: SparkSession, root: str) -> DataFrame:
    """Dispute cases attached to their transactions."""
    land = Landing(spark, root)
    return deliveries.dispute_case_matching(land.disputes, land.feed)


def dispute_rate_by_branch_job(spark: SparkSession, root: str) -> DataFrame:
    """Shares of disputed and fraudulent transactions per branch."""
    land = Landing(spark, root)
    return deliveries.dispute_rate_by_branch(land.feed, land.branches, land.disputes)


def branch_cash_position_job(spark: SparkSession, root: str) -> DataFrame:
    """Running cash position per branch and posting day."""
    land = Landing(spark, root)
    return reports.branch_cash_position(land.feed, land.branches, land.calendar)


def transaction_detail_job(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its account, owner, branch and day, stored as the ``transaction_detail`` snapshot."""
    land = Landing(spark, root)
    df = extracts.transaction_detail(land.feed, land.accounts, land.customers, land.branches, land.calendar)
    return _snapshot(spark, "transaction_detail", df)


def dormant_account_reactivations_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that move money again after half a year of silence, a sign of account takeover."""
    return activity.dormant_account_reactivations(Landing(spark, root).feed)


def average_daily_balances_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily balances per account and month, the basis for interest and overdraft fees."""
    land = Landing(spark, root)
    return balances.average_daily_balances(land.feed, land.accounts, land.calendar)


def activity_before_transaction_job(spark: SparkSession, root: str) -> DataFrame:
    """What each transaction's account did in the day before it."""
    return activity.activity_before_transaction(Landing(spark, root).feed)


def match_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing transfers with the deposits on other accounts that they became."""
    return transfers.match_transfers(Landing(spark, root).feed)
