"""Load rules, defaults, conforming, all-or-nothing and quarantining loads, onboarding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import accounts, branches, customers, feed, table
from pyspark.sql import functions as F

from strongroom.operators import loading, onboarding, quality
from strongroom.operators.calendar import default_calendar
from strongroom.plans.common import fresh_warehouse


def _findings(df):
    return sorted((r.table_name, r.rule, r.column_name, r.key_value, r.n_rows) for r in df.collect())


def test_omitted_columns_get_defaults_and_explicit_nulls_stay(spark):
    batch = spark.createDataFrame([(1, "A", "a@x", None)], "customer_id long, full_name string, email string, "
                                                           "risk_tier string")
    filled = quality.apply_defaults(batch, "dim_customers", "2026-01-01 00:00:00").first()
    assert filled.risk_tier is None and filled.created_at == dt.datetime(2026, 1, 1)
    omitted = quality.apply_defaults(batch.drop("risk_tier"), "dim_customers", "2026-01-01 00:00:00").first()
    assert omitted.risk_tier == "Low"


def test_unique_is_exact_and_ignores_nulls(spark):
    dims = table(spark, "dim_customers", [(1, "A", "a@example.com", None, None), (2, "B", "a@example.com", None, None),
                                          (3, "C", "A@example.com", None, None), (4, "D", None, None, None),
                                          (5, "E", None, None, None)])
    assert _findings(quality.check_unique({"dim_customers": dims})) == [
        ("dim_customers", "unique", "email", "a@example.com", 2)]


def test_foreign_keys_pass_nulls_and_report_orphans_once_per_value(spark):
    rows = feed(spark, [{"account_id": 9}, {"account_id": 9}, {"account_id": None}, {"date_id": 20240230}])
    parents = {"dim_accounts": accounts(spark), "dim_branches": branches(spark), "dim_date": default_calendar(spark)}
    assert _findings(quality.check_foreign_keys({"transaction_feed": rows}, parents)) == [
        ("transaction_feed", "foreign_key", "account_id", "9", 2),
        ("transaction_feed", "foreign_key", "date_id", "20240230", 1)]


def test_value_limits_trim_trailing_blanks_and_catch_big_money(spark):
    dims = table(spark, "dim_branches", [(1, "B" * 21, "R", "C"), (2, "B" * 20 + "   ", "R", "C"),
                                         (3, " " + "B" * 20, "R", "C")])
    rows = feed(spark, [{"amount": Decimal("10000000000000.00")}, {"amount": Decimal("9999999999999.99")}])
    got = _findings(quality.check_value_limits({"dim_branches": dims, "transaction_feed": rows}))
    assert got == [("dim_branches", "length", "branch_code", "1", 1), ("dim_branches", "length", "branch_code", "3", 1),
                   ("transaction_feed", "numeric_overflow", "amount", "t00000", 1)]


def test_not_null_and_primary_key(spark):
    dims = table(spark, "dim_accounts", [(1, None, None, None, dt.date(2024, 1, 1)), (1, 2, "Savings", True, None)])
    assert _findings(quality.check_not_null({"dim_accounts": dims})) == [
        ("dim_accounts", "not_null", "account_type", "1", 1), ("dim_accounts", "not_null", "opened_date", "1", 1)]
    assert _findings(quality.check_primary_key({"dim_accounts": dims})) == [
        ("dim_accounts", "primary_key", "account_id", "1", 2)]


def test_clean_tables_give_no_findings(spark):
    tables = {"dim_branches": branches(spark), "dim_customers": customers(spark), "dim_accounts": accounts(spark),
              "transaction_feed": feed(spark, [{}, {"account_id": 2}])}
    assert quality.all_findings(tables, default_calendar(spark)).count() == 0
    assert quality.data_quality_scorecard(tables, default_calendar(spark)).count() == 0


def test_conform_types_nulls_only_oversized_money(spark):
    rows = feed(spark, [{"amount": Decimal("12345678901234.00")}, {"amount": 5, "transaction_type": " Transfer"}])
    got = sorted(quality.conform_types(rows).collect(), key=lambda r: r.txn_seq)
    assert got[0].amount is None and got[1].amount == Decimal("5.00") and got[1].transaction_type == " Transfer"
    assert quality.conform_types(rows).columns[-1] == "txn_seq"


LOADED_AT = "2026-01-01 00:00:00"


def _batches(spark, facts):
    return {"dim_branches": branches(spark), "dim_customers": customers(spark), "dim_accounts": accounts(spark),
            "transaction_feed": facts}


def test_one_orphan_rejects_the_whole_load_and_writes_nothing(spark):
    wh = fresh_warehouse(spark, "test_reject")
    report = loading.load_star_schema(_batches(spark, feed(spark, [{}, {"account_id": 99}])), default_calendar(spark), wh, LOADED_AT)
    assert {r.status for r in report.collect()} == {"rejected"}
    assert not any(wh.exists(t) for t in ("dim_branches", "fact_transactions"))


def test_clean_load_writes_all_tables_with_balances(spark):
    wh = fresh_warehouse(spark, "test_load")
    report = loading.load_star_schema(_batches(spark, feed(spark, [{"amount": 10}, {"amount": 3, "transaction_type": "Fee"}])),
                                      default_calendar(spark), wh, LOADED_AT)
    assert {r.status for r in report.collect()} == {"loaded"}
    assert sorted(r.post_transaction_balance for r in wh.table("fact_transactions").collect()) == [
        Decimal("7.00"), Decimal("10.00")]


def test_a_load_fills_omitted_columns_with_their_defaults(spark):
    wh, batches = fresh_warehouse(spark, "test_load"), _batches(spark, feed(spark, [{}, {}]).drop("transaction_id", "execution_timestamp"))
    batches["dim_customers"] = batches["dim_customers"].drop("created_at", "risk_tier")
    batches["dim_accounts"] = batches["dim_accounts"].drop("is_active")
    report = loading.load_star_schema(batches, default_calendar(spark), wh, LOADED_AT)
    assert {r.status for r in report.collect()} == {"loaded"}
    assert {(r.risk_tier, str(r.created_at)) for r in wh.table("dim_customers").collect()} == {("Low", LOADED_AT)}
    assert all(r.is_active for r in wh.table("dim_accounts").collect())
    facts = wh.table("fact_transactions").collect()
    assert len({r.transaction_id for r in facts}) == 2 and {str(r.execution_timestamp) for r in facts} == {LOADED_AT}


def test_quarantine_keeps_the_law_and_judges_parents_first(spark):
    dims = accounts(spark, [(1, 1, "Checking", True, None), (2, 2, "Savings", True, dt.date(2024, 1, 1))])
    same = {"account_id": 2, "transaction_id": "dup", "txn_seq": 50, "execution_timestamp": dt.datetime(2024, 3, 1, 12)}
    facts = feed(spark, [{"account_id": 1}, dict(same, ingested_at=dt.datetime(2024, 3, 2)),
                         dict(same, ingested_at=dt.datetime(2025, 1, 1)), {"account_id": 2, "transaction_id": "z"}])
    wh = fresh_warehouse(spark, "test_quarantine")
    batches = {"dim_branches": branches(spark), "dim_customers": customers(spark), "dim_accounts": dims,
               "transaction_feed": facts}
    report = {r.table_name: r for r in loading.quarantine_load(batches, default_calendar(spark), wh, "l1").collect()}
    for r in report.values():
        assert r.rows_in == r.rows_collapsed + r.rows_loaded + r.rows_quarantined
    assert report["dim_accounts"].rows_quarantined == 1
    assert (report["fact_transactions"].rows_collapsed, report["fact_transactions"].rows_loaded) == (1, 2)
    reasons = {tuple(r.reasons) for r in wh.table("quarantine").where(F.col("table_name") == "fact_transactions").collect()}
    assert ("foreign_key:account_id",) in reasons


def test_onboarding_rejects_clashes_and_keys_in_order(spark):
    stored = customers(spark)
    forms = table(spark, "customer_signups", [
        (10, "New One", "new1@example.com", None, "Checking", dt.datetime(2026, 10, 2)),
        (10, "New One", "new1@example.com", None, "Checking", dt.datetime(2026, 10, 2)),
        (11, "Clash", "ann@example.com", "Low", "Savings", dt.datetime(2026, 10, 1)),
        (12, "Other Case", "ANN@example.com", "Low", "Savings", dt.datetime(2026, 10, 3)),
        (13, None, "x@example.com", "Low", "Savings", dt.datetime(2026, 10, 1)),
        (14, "Twin", "twin@example.com", "Low", "Credit", dt.datetime(2026, 10, 1)),
        (15, "Twin", "twin@example.com", "Low", "Credit", dt.datetime(2026, 10, 1)),
        (16, "Early", "early@example.com", "High", "Credit", dt.datetime(2026, 9, 30)),
    ])
    out, _, _, rejected = onboarding.onboard(forms, stored, accounts(spark), "2026-12-31 00:00:00")
    got = sorted((r.signup_row, r.customer_id, r.account_id) for r in out.collect())
    assert got == [(10, 4, 4), (12, 5, 5), (16, 3, 3)]
    assert rejected.count() == 4


def test_stopped_load_rerun_equals_one_uninterrupted_load(spark):
    dims = accounts(spark, [(1, 1, "Checking", True, dt.date(2024, 1, 1)), (2, 9, "Savings", True, dt.date(2024, 1, 1))])
    facts = feed(spark, [{"account_id": 1}, {"account_id": 2}, {"account_id": 1, "amount": 3}])
    batches = {"dim_branches": branches(spark), "dim_customers": customers(spark), "dim_accounts": dims,
               "transaction_feed": facts}
    targets = ("dim_branches", "dim_customers", "dim_accounts", "dim_date", "fact_transactions", "quarantine")
    resumed, once = fresh_warehouse(spark, "test_resume"), fresh_warehouse(spark, "test_once")
    loading.quarantine_load(batches, default_calendar(spark), resumed, "load-7", tables=targets[:2])
    assert not resumed.exists("fact_transactions")
    loading.quarantine_load(batches, default_calendar(spark), resumed, "load-7")
    loading.quarantine_load(batches, default_calendar(spark), resumed, "load-7")
    loading.quarantine_load(batches, default_calendar(spark), once, "load-7")
    for t in targets:
        assert sorted(map(tuple, resumed.table(t).collect())) == sorted(map(tuple, once.table(t).collect())), t
    assert resumed.count("fact_transactions") == 2 and resumed.count("quarantine") == 2


def test_a_balance_that_does_not_fit_is_quarantined_and_the_rest_loads(spark):
    wh = fresh_warehouse(spark, "test_balance")
    rows = feed(spark, [{"amount": "9000000000000.00"}, {"amount": "9000000000000.00"}, {"amount": 5}, {"account_id": 2, "amount": 3}])
    report = {r.table_name: r for r in loading.quarantine_load(_batches(spark, rows), default_calendar(spark), wh, "l1").collect()}
    fact = report["fact_transactions"]
    assert (fact.rows_in, fact.rows_loaded, fact.rows_quarantined) == (4, 3, 1)
    assert {r.transaction_id: r.post_transaction_balance for r in wh.table("fact_transactions").collect()} == {
        "t00000": Decimal("9000000000000.00"), "t00002": Decimal("9000000000005.00"), "t00003": Decimal("3.00")}
    assert {tuple(r.reasons) for r in wh.table("quarantine").collect()} == {("numeric_overflow:post_transaction_balance",)}
