"""Wide extracts of the star schema for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.money import signed_amount


def transaction_detail(fact: DataFrame, accounts: DataFrame, customers: DataFrame, branches: DataFrame,
                       calendar: DataFrame) -> DataFrame:
    """Every transaction with the attributes of its account, owner, branch and day.

    Each row of ``fact`` gives one row; a key that is NULL or unknown leaves its columns NULL.
    Owners are joined to accounts first, so the transactions are shuffled by account only once. There
    they stream past a table of the accounts, so a task never sorts them.
    """
    owned = accounts.select("account_id", "account_type", "is_active", "customer_id").join(
        customers.select("customer_id", "full_name", "risk_tier"), "customer_id", "left")
    days = calendar.select("date_id", "full_date", "year", "quarter", "month", "is_weekend")
    places = branches.select("branch_id", "branch_code", "region", "city")
    return fact.join(days, "date_id", "left").join(places, "branch_id", "left").join(owned.hint("shuffle_hash"), "account_id", "left").select(
        "transaction_id", "transaction_type", "amount", signed_amount().cast("decimal(18,2)").alias("signed_amount"),
        "execution_timestamp", "date_id", "full_date", "year", "quarter", "month", "is_weekend",
        "account_id", "account_type", "is_active", "customer_id", "full_name", "risk_tier",
        "branch_id", "branch_code", "region", "city")


TRANSACTION_DETAIL_SQL = """
SELECT f.transaction_id, f.transaction_type, f.amount,
       CAST(CASE WHEN f.transaction_type = 'Deposit' THEN f.amount ELSE -f.amount END AS DECIMAL(18,2)) AS signed_amount,
       f.execution_timestamp, f.date_id, CAST(d.day AS DATE) AS full_date, CAST(year(d.day) AS INTEGER) AS year,
       CAST(quarter(d.day) AS INTEGER) AS quarter, CAST(month(d.day) AS INTEGER) AS month,
       isodow(d.day) >= 6 AS is_weekend, f.account_id, a.account_type, a.is_active, a.customer_id, c.full_name, c.risk_tier,
       f.branch_id, b.branch_code, b.region, b.city
FROM transaction_feed f
LEFT JOIN range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) d(day)
       ON f.date_id = CAST(strftime(d.day, '%Y%m%d') AS INTEGER)
LEFT JOIN dim_accounts a ON a.account_id = f.account_id
LEFT JOIN dim_customers c ON c.customer_id = a.customer_id
LEFT JOIN dim_branches b ON b.branch_id = f.branch_id
"""
