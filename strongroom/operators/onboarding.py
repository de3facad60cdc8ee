"""Onboarding signup forms as new customers with their first accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators import quality
from strongroom.operators.keys import assign_surrogate_keys, max_key

SIGNUP_LIMITS = {"full_name": 100, "email": 150, "risk_tier": 20, "account_type": 30}
"""Declared text limits that apply to a form's values."""


def judge_signups(signups: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct forms with ``reasons`` (empty when the form is accepted).

    A form is rejected when its email or name is missing, a value is over its limit, or its
    exact email belongs to a stored customer or to another form.
    """
    forms = signups.distinct()
    stored = customers.where(F.col("email").isNotNull()).select("email").distinct() \
        .withColumn("_stored", F.lit(True))
    shared = forms.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.countDistinct("signup_row").alias("_forms")
    )
    j = forms.join(stored, "email", "left").join(shared, "email", "left")
    flags = [
        F.when(F.col("email").isNull(), F.lit("not_null:email")),
        F.when(F.col("full_name").isNull(), F.lit("not_null:full_name")),
        *[F.when(quality.length_violation(c, n), F.lit(f"length:{c}")) for c, n in SIGNUP_LIMITS.items()],
        F.when(F.col("_stored"), F.lit("email_in_use:stored_customer")),
        F.when(F.col("_forms") > 1, F.lit("email_in_use:other_form")),
    ]
    return j.withColumn("reasons", F.filter(F.array(*flags), lambda x: x.isNotNull())).drop("_stored", "_forms")


SIGNUP_ORDER = ["submitted_at", "signup_row"]


def onboard(signups: DataFrame, customers: DataFrame, accounts: DataFrame, load_ts: str
            ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Accepted forms keyed in (submitted_at, signup_row) order after the stored maxima.

    Returns (accepted, new customer rows, new account rows, rejected forms with reasons).
    """
    judged = judge_signups(signups, customers).checkpoint()
    accepted = judged.where(F.size("reasons") == 0).drop("reasons")
    rejected = judged.where(F.size("reasons") > 0)
    ranked = assign_surrogate_keys(accepted, "_rank", SIGNUP_ORDER)
    c0, a0 = max_key(customers, "customer_id"), max_key(accounts, "account_id")
    keyed = ranked.select(
        "*", (F.lit(c0) + F.col("_rank")).alias("customer_id"), (F.lit(a0) + F.col("_rank")).alias("account_id"),
        F.to_date("submitted_at").alias("opened_date"),
    ).checkpoint()
    new_customers = keyed.select(
        "customer_id", "full_name", "email", "risk_tier", F.lit(load_ts).cast("timestamp_ntz").alias("created_at")
    )
    new_accounts = keyed.select("account_id", "customer_id", "account_type", F.lit(True).alias("is_active"),
                                "opened_date")
    out = keyed.select("signup_row", "customer_id", "account_id", "email", "account_type", "opened_date")
    return out, new_customers, new_accounts, rejected


ONBOARD_SIGNUPS_SQL = """
WITH f AS (SELECT DISTINCT * FROM customer_signups),
sh AS (SELECT email, COUNT(DISTINCT signup_row) AS n FROM f WHERE email IS NOT NULL GROUP BY email),
ok AS (SELECT f.* FROM f LEFT JOIN sh ON f.email = sh.email
       WHERE f.email IS NOT NULL AND f.full_name IS NOT NULL
         AND COALESCE(length(rtrim(f.full_name, ' ')) <= 100, true) AND COALESCE(length(rtrim(f.email, ' ')) <= 150, true)
         AND COALESCE(length(rtrim(f.risk_tier, ' ')) <= 20, true) AND COALESCE(length(rtrim(f.account_type, ' ')) <= 30, true)
         AND f.email NOT IN (SELECT email FROM dim_customers WHERE email IS NOT NULL)
         AND COALESCE(sh.n, 0) <= 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY submitted_at, signup_row) AS rk FROM ok)
SELECT signup_row, CAST((SELECT MAX(customer_id) FROM dim_customers) + rk AS BIGINT) AS customer_id,
       CAST((SELECT MAX(account_id) FROM dim_accounts) + rk AS BIGINT) AS account_id,
       email, account_type, CAST(submitted_at AS DATE) AS opened_date
FROM r
"""
"""DuckDB statement of the accepted signups."""
