"""Synthetic warehouse: laws of each generator and the planted attack end to end."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from strongroom.operators import generate
from strongroom.operators.calendar import calendar_dimension
from strongroom.plans.common import fresh_warehouse
from strongroom.plans.warehouse import seed_synthetic_warehouse


def test_branch_codes_unique_and_repeatable(spark):
    a = generate.generate_branches(spark, 500, seed=3)
    b = generate.generate_branches(spark, 500, seed=3).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    codes = [r.branch_code for r in a.collect()]
    assert len(set(codes)) == 500 and all(c.startswith("BR-") and len(c) == 7 for c in codes)
    assert a.where((F.length("region") > 50) | F.col("city").isNull()).count() == 0


def test_customers_unique_emails_ignoring_case_and_tiers_uniform(spark):
    c = generate.generate_customers(spark, 3000, seed=2)
    assert c.select(F.lower("email")).distinct().count() == 3000
    tiers = {r.risk_tier: r["count"] for r in c.groupBy("risk_tier").count().collect()}
    assert set(tiers) == {"Low", "Medium", "High"} and all(abs(v - 1000) < 6 * 26 for v in tiers.values())


def test_accounts_follow_customers(spark):
    c = generate.generate_customers(spark, 40, seed=2)
    a = generate.generate_accounts(c, "2026-12-31", seed=2).collect()
    assert sorted(r.account_id for r in a) == list(range(1, 41))
    assert all(r.account_id == r.customer_id and r.is_active for r in a)
    assert all(0 <= (__import__("datetime").date(2026, 12, 31) - r.opened_date).days <= 1095 for r in a)


def test_transactions_draw_valid_keys_and_amounts(spark):
    cal = calendar_dimension(spark)
    br = generate.generate_branches(spark, 5, seed=1)
    ac = generate.generate_accounts(generate.generate_customers(spark, 50, seed=1), seed=1)
    t = generate.generate_transactions(spark, ac, br, cal, 2000, seed=1)
    assert t.count() == 2000 and t.select("transaction_id").distinct().count() == 2000
    assert t.join(ac, "account_id", "left_anti").count() == 0 and t.join(cal, "date_id", "left_anti").count() == 0
    lo, hi = t.agg(F.min("amount"), F.max("amount")).first()
    assert Decimal("10.00") <= lo and hi <= Decimal("5000.00")


def test_inject_pattern_replaces_in_place(spark):
    rows = spark.range(1, 1001).selectExpr("id AS txn_seq", "7 AS account_id", "'Deposit' AS transaction_type",
                                           "CAST(12.5 AS DECIMAL(18,2)) AS amount", "3 AS branch_id")
    out = generate.inject_pattern(rows, 99, every=500)
    hit = out.where(F.col("account_id") == 99).collect()
    assert out.count() == 1000 and sorted(r.txn_seq for r in hit) == [500, 1000]
    assert all(r.amount == Decimal("0.02") and r.branch_id == 3 for r in hit)


def test_seeded_warehouse_is_the_same_at_any_partitioning(spark):
    a, b = fresh_warehouse(spark, "test_seed_a"), fresh_warehouse(spark, "test_seed_b")
    seed_synthetic_warehouse(spark, a, n_transactions=1500, every=100)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        seed_synthetic_warehouse(spark, b, n_transactions=1500, every=100)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for t in ("dim_branches", "dim_customers", "dim_accounts", "fact_transactions"):
        assert sorted(map(tuple, a.table(t).collect())) == sorted(map(tuple, b.table(t).collect())), t
