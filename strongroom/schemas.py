"""Declared schemas and load rules of the landing tables and the warehouse star schema.

The warehouse is five tables: four dimensions (customers, branches, accounts, calendar) around one
fact of money movements. Landing tables are what the loaders receive; they use the same names for
the dimensions and ``transaction_feed`` for the fact, and nothing in them has been validated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
"""Stored money type of the warehouse fact."""

FEED_MONEY = T.DecimalType(18, 2)
"""Money type of the landing feed; wide enough to carry amounts the warehouse rejects."""

MONEY_INTEGER_DIGITS = 13
"""Integer digits a stored amount may use (precision 15, scale 2)."""

SUM_MONEY = T.DecimalType(28, 2)
"""Type of every money total in the reports."""

CALENDAR_START = "2024-01-01"
CALENDAR_END = "2026-12-31"
"""Default span of the calendar dimension, both ends included."""


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LANDING_SCHEMAS: dict[str, T.StructType] = {
    "dim_branches": _struct(
        ("branch_id", T.LongType()),
        ("branch_code", T.StringType()),
        ("region", T.StringType()),
        ("city", T.StringType()),
    ),
    "dim_customers": _struct(
        ("customer_id", T.LongType()),
        ("full_name", T.StringType()),
        ("email", T.StringType()),
        ("risk_tier", T.StringType()),
        ("created_at", T.TimestampNTZType()),
    ),
    "dim_accounts": _struct(
        ("account_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("account_type", T.StringType()),
        ("is_active", T.BooleanType()),
        ("opened_date", T.DateType()),
    ),
    "transaction_feed": _struct(
        ("transaction_id", T.StringType()),
        ("txn_seq", T.LongType()),
        ("account_id", T.LongType()),
        ("branch_id", T.LongType()),
        ("date_id", T.IntegerType()),
        ("transaction_type", T.StringType()),
        ("amount", FEED_MONEY),
        ("execution_timestamp", T.TimestampNTZType()),
        ("ingested_at", T.TimestampNTZType()),
    ),
    "dispute_cases": _struct(
        ("case_id", T.LongType()),
        ("transaction_id", T.StringType()),
        ("account_id", T.LongType()),
        ("opened_at", T.TimestampNTZType()),
        ("reason", T.StringType()),
        ("outcome", T.StringType()),
    ),
    "customer_signups": _struct(
        ("signup_row", T.LongType()),
        ("full_name", T.StringType()),
        ("email", T.StringType()),
        ("risk_tier", T.StringType()),
        ("account_type", T.StringType()),
        ("submitted_at", T.TimestampNTZType()),
    ),
    "account_updates": _struct(
        ("delivery_id", T.LongType()),
        ("account_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("account_type", T.StringType()),
        ("is_active", T.BooleanType()),
        ("opened_date", T.DateType()),
        ("delivered_at", T.TimestampNTZType()),
    ),
    "new_branches": _struct(
        ("branch_id", T.LongType()),
        ("branch_code", T.StringType()),
        ("region", T.StringType()),
        ("city", T.StringType()),
        ("delivered_at", T.TimestampNTZType()),
    ),
}

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": LANDING_SCHEMAS["dim_customers"],
    "dim_branches": LANDING_SCHEMAS["dim_branches"],
    "dim_accounts": LANDING_SCHEMAS["dim_accounts"],
    "dim_date": _struct(
        ("date_id", T.IntegerType()),
        ("full_date", T.DateType()),
        ("year", T.IntegerType()),
        ("quarter", T.IntegerType()),
        ("month", T.IntegerType()),
        ("month_name", T.StringType()),
        ("day_of_week", T.StringType()),
        ("is_weekend", T.BooleanType()),
    ),
    "fact_transactions": _struct(
        ("transaction_id", T.StringType()),
        ("account_id", T.LongType()),
        ("branch_id", T.LongType()),
        ("date_id", T.IntegerType()),
        ("transaction_type", T.StringType()),
        ("amount", MONEY),
        ("post_transaction_balance", MONEY),
        ("execution_timestamp", T.TimestampNTZType()),
    ),
}

WAREHOUSE_TABLES = ("dim_customers", "dim_branches", "dim_accounts", "dim_date", "fact_transactions")
"""Warehouse tables in creation order: parents before children."""

LOAD_ORDER = ("dim_branches", "dim_customers", "dim_accounts", "dim_date", "fact_transactions")
"""Order in which a load writes the tables: every parent before its children."""


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableRules:
    """Load rules of one table, as the warehouse declares them."""

    table: str
    key: str
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    money: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()


RULES: dict[str, TableRules] = {
    "dim_customers": TableRules(
        table="dim_customers",
        key="customer_id",
        required=("customer_id", "full_name", "email"),
        unique=("email",),
        lengths={"full_name": 100, "email": 150, "risk_tier": 20},
    ),
    "dim_branches": TableRules(
        table="dim_branches",
        key="branch_id",
        required=("branch_id", "branch_code", "region", "city"),
        unique=("branch_code",),
        lengths={"branch_code": 20, "region": 50, "city": 50},
    ),
    "dim_accounts": TableRules(
        table="dim_accounts",
        key="account_id",
        required=("account_id", "account_type", "opened_date"),
        lengths={"account_type": 30},
        foreign_keys=(ForeignKey("customer_id", "dim_customers", "customer_id"),),
    ),
    "transaction_feed": TableRules(
        table="transaction_feed",
        key="transaction_id",
        required=("transaction_id", "transaction_type", "amount"),
        lengths={"transaction_type": 30},
        money=("amount",),
        foreign_keys=(
            ForeignKey("account_id", "dim_accounts", "account_id"),
            ForeignKey("branch_id", "dim_branches", "branch_id"),
            ForeignKey("date_id", "dim_date", "date_id"),
        ),
    ),
}
"""Rules per landing table; the feed is checked as the fact it becomes."""

SNAPSHOTS = {
    "mvw_daily_branch_activity": "daily_branch_activity",
    "mvw_transaction_anomalies": "transaction_anomalies",
    "mvw_rolling_balances": "rolling_balances",
}
"""Stored dashboard snapshots and the report each one holds."""

LIVE_VIEWS = {"vw_salami_slicing_alerts": "salami_slicing_alerts"}
"""Views recomputed on every read."""

REPORT_SCHEMAS: dict[str, T.StructType] = {
    "mvw_daily_branch_activity": _struct(
        ("full_date", T.DateType()),
        ("branch_code", T.StringType()),
        ("region", T.StringType()),
        ("total_transactions", T.LongType()),
        ("total_deposits", SUM_MONEY),
        ("total_outflows", SUM_MONEY),
        ("net_daily_flow", SUM_MONEY),
    ),
    "mvw_transaction_anomalies": _struct(
        ("transaction_id", T.StringType()),
        ("full_name", T.StringType()),
        ("account_type", T.StringType()),
        ("transaction_type", T.StringType()),
        ("amount", FEED_MONEY),
        ("avg_transaction_size", T.DoubleType()),
        ("execution_timestamp", T.TimestampNTZType()),
    ),
    "mvw_rolling_balances": _struct(
        ("account_id", T.LongType()),
        ("full_name", T.StringType()),
        ("execution_timestamp", T.TimestampNTZType()),
        ("transaction_type", T.StringType()),
        ("amount", FEED_MONEY),
        ("calculated_rolling_balance", SUM_MONEY),
    ),
    "vw_salami_slicing_alerts": _struct(
        ("account_id", T.LongType()),
        ("total_transactions", T.LongType()),
        ("amount_variance", T.DoubleType()),
    ),
}
"""Column names and types of the three snapshots and the live alert view."""

FINDING_SCHEMA = _struct(
    ("table_name", T.StringType()),
    ("rule", T.StringType()),
    ("column_name", T.StringType()),
    ("key_value", T.StringType()),
    ("n_rows", T.LongType()),
)
"""Shape of every data-quality finding."""
