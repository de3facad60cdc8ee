"""Repeatable synthetic warehouse data: branches, customers, accounts and a ledger, plus the
planted ghost account and salami-slicing pattern that the alert must find.

Every value is a column expression over ``spark.range`` or an existing table, drawn with hash
draws (``functions.draws``), so a table of any size is built in parallel and the same seed
gives the same rows on any partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongroom.functions.draws import pick, uniform_below
from strongroom.functions.ids import uuid_from_columns
from strongroom.operators.keys import assign_surrogate_keys, draw_keys
from strongroom.schemas import LANDING_SCHEMAS, MONEY

# Syllables for invented place and person names (our own; any pronounceable parts would do).
NAME_STARTS = ["Al", "Bren", "Cor", "Dal", "El", "Fen", "Gar", "Hal", "Is", "Jor", "Kel", "Lor", "Mar", "Nor",
               "Or", "Pel", "Quen", "Ros", "Sal", "Tor", "Ul", "Val", "Wen", "Yar", "Zel"]
NAME_ENDS = ["a", "an", "ar", "en", "ia", "in", "is", "o", "on", "or", "os", "us", "wyn", "eth", "ric"]
COUNTRY_ENDS = ["land", "mark", "ia", "stan", "vale", "mere", "ora", "heim"]
CITY_ENDS = ["ford", "ton", "bury", "field", "port", "wick", "haven", "mouth", "bridge", "stead"]

RISK_TIERS = ["Low", "Medium", "High"]
ACCOUNT_TYPES = ["Checking", "Savings", "Credit"]
TRANSACTION_TYPES = ["Deposit", "Withdrawal", "Transfer"]

GHOST_NAME = "System Daemon"
"""Name of the internal customer that carries a planted pattern."""

OPENING_WINDOW_DAYS = 1096
"""Accounts open uniformly within this many days ending at the as-of date (three years)."""


def _word(seed: int, stream: str, ident: str, ends: list[str]) -> F.Column:
    return F.concat(pick(NAME_STARTS, seed, f"{stream}:a", ident), pick(NAME_ENDS, seed, f"{stream}:b", ident),
                    pick(ends, seed, f"{stream}:c", ident))


def _shaped(df: DataFrame, like: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.fields])


def generate_branches(spark: SparkSession, n: int = 5, seed: int = 1,
                      like: T.StructType | None = None) -> DataFrame:
    """``n`` branches keyed 1..n, each with a unique ``BR-`` code of four digits (more only past
    10,000 branches), an invented country in ``region`` and an unrelated invented city.

    Codes come from ``(id * 7919 + seed) mod 10^d``: 7919 is prime and shares no factor with
    10^d, so distinct ids give distinct codes.
    """
    digits = max(4, len(str(n - 1)))
    ids = spark.range(1, n + 1).select(F.col("id").alias("branch_id"))
    code_num = F.pmod(F.col("branch_id") * F.lit(7919) + F.lit(int(seed)), F.lit(10 ** digits))
    df = ids.select(
        "branch_id",
        F.concat(F.lit("BR-"), F.lpad(code_num.cast("string"), digits, "0")).alias("branch_code"),
        _word(seed, "country", "branch_id", COUNTRY_ENDS).alias("region"),
        _word(seed, "city", "branch_id", CITY_ENDS).alias("city"),
    )
    return _shaped(df, like or LANDING_SCHEMAS["dim_branches"])


def generate_customers(spark: SparkSession, n: int = 50, seed: int = 1, load_ts: str = "2026-12-31 00:00:00",
                       like: T.StructType | None = None) -> DataFrame:
    """``n`` customers keyed 1..n with invented names, an email unique by its id (also ignoring
    case), a risk tier drawn uniformly from Low, Medium, High, and ``created_at = load_ts``."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("customer_id"))
    first = F.concat(pick(NAME_STARTS, seed, "first:a", "customer_id"), pick(NAME_ENDS, seed, "first:b", "customer_id"))
    last = _word(seed, "last", "customer_id", CITY_ENDS)
    df = ids.select(
        "customer_id",
        F.concat_ws(" ", first, last).alias("full_name"),
        F.lower(F.concat_ws(".", first, last, F.col("customer_id").cast("string"))).alias("_local"),
        pick(RISK_TIERS, seed, "risk", "customer_id").alias("risk_tier"),
        F.lit(load_ts).cast("timestamp_ntz").alias("created_at"),
    ).withColumn("email", F.concat(F.col("_local"), F.lit("@example.com")))
    return _shaped(df, like or LANDING_SCHEMAS["dim_customers"])


def generate_accounts(customers: DataFrame, as_of: str | dt.date = "2026-12-31", seed: int = 1,
                      like: T.StructType | None = None) -> DataFrame:
    """One active account per customer, keyed 1..N in customer order, of a type drawn uniformly
    from Checking, Savings, Credit, opened uniformly within the three years ending at ``as_of``."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    owners = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    keyed = assign_surrogate_keys(owners, "account_id", ["customer_id"])
    df = keyed.select(
        "account_id", "customer_id",
        pick(ACCOUNT_TYPES, seed, "account_type", "customer_id").alias("account_type"),
        F.lit(True).alias("is_active"),
        F.date_sub(F.lit(as_of), uniform_below(OPENING_WINDOW_DAYS, seed, "opened", "customer_id").cast("int"))
        .alias("opened_date"),
    )
    return _shaped(df, like or LANDING_SCHEMAS["dim_accounts"])


def generate_transactions(spark: SparkSession, accounts: DataFrame, branches: DataFrame, calendar: DataFrame,
                          n: int = 10_000, seed: int = 1) -> DataFrame:
    """``n`` ledger rows numbered 1..n in ``txn_seq``; account, branch and day drawn uniformly
    with replacement from the given tables, type uniformly from Deposit, Withdrawal, Transfer,
    amount uniformly over whole cents from 10.00 to 5,000.00, a UUID from the seed and sequence,
    and no execution time (the load stamps it)."""
    rows = spark.range(1, n + 1).select(F.col("id").alias("txn_seq"))
    rows = draw_keys(rows, accounts, "account_id", seed, identity=["txn_seq"])
    rows = draw_keys(rows, branches, "branch_id", seed, identity=["txn_seq"])
    rows = draw_keys(rows, calendar, "date_id", seed, identity=["txn_seq"])
    cents = F.lit(1000) + uniform_below(499_001, seed, "amount", "txn_seq")
    drawn = rows.select(
        "txn_seq", F.lit(int(seed)).alias("_seed"), "account_id", "branch_id", "date_id",
        pick(TRANSACTION_TYPES, seed, "type", "txn_seq").alias("transaction_type"),
        (cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY).alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("execution_timestamp"),
    )
    return drawn.withColumn("transaction_id", uuid_from_columns("_seed", "txn_seq")).select(
        "txn_seq", "transaction_id", "account_id", "branch_id", "date_id", "transaction_type", "amount",
        "execution_timestamp",
    )


def ghost_records(customers: DataFrame, accounts: DataFrame, as_of: str | dt.date, email: str) -> DataFrame:
    """One row describing the internal ghost customer and its new Checking account, keyed after
    the stored maxima of each table."""
    spark = customers.sparkSession
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    next_customer = (customers.agg(F.max("customer_id")).first()[0] or 0) + 1
    next_account = (accounts.agg(F.max("account_id")).first()[0] or 0) + 1
    schema = ("customer_id bigint, account_id bigint, full_name string, email string, risk_tier string, "
              "account_type string, is_active boolean, opened_date date")
    return spark.createDataFrame(
        [(next_customer, next_account, GHOST_NAME, email, "Low", "Checking", True, as_of)], schema
    )


def ghost_customer_row(ghost: DataFrame, load_ts: str) -> DataFrame:
    """The ghost as a dim_customers row."""
    return _shaped(ghost.select("customer_id", "full_name", "email", "risk_tier",
                                F.lit(load_ts).cast("timestamp_ntz").alias("created_at")),
                   LANDING_SCHEMAS["dim_customers"])


def ghost_account_row(ghost: DataFrame) -> DataFrame:
    """The ghost's account as a dim_accounts row."""
    return _shaped(ghost.select("account_id", "customer_id", "account_type", "is_active", "opened_date"),
                   LANDING_SCHEMAS["dim_accounts"])


def inject_pattern(fact: DataFrame, account_id: int, every: int = 500, txn_type: str = "Withdrawal",
                   amount: str = "0.02", seq: str = "txn_seq") -> DataFrame:
    """Replace every ``every``-th posting (by ``seq``) with a tiny ``txn_type`` of ``amount`` on
    ``account_id``; branch, date, other columns and the row count stay as they were."""
    hit = (F.pmod(F.col(seq), F.lit(int(every))) == 0)
    amount_type = fact.schema["amount"].dataType
    return fact.withColumns({
        "account_id": F.when(hit, F.lit(int(account_id)).cast("long")).otherwise(F.col("account_id")),
        "transaction_type": F.when(hit, F.lit(txn_type)).otherwise(F.col("transaction_type")),
        "amount": F.when(hit, F.lit(amount).cast(amount_type)).otherwise(F.col("amount")),
    })
