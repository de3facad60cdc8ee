"""What jobs shuffle and store must not grow faster than their tables."""

import datetime as dt

import pytest
from conftest import T0, accounts, branches, customers, feed

from strongroom.operators import corrections, extracts, loading
from strongroom.operators.calendar import default_calendar
from strongroom.plans.common import fresh_tables, fresh_warehouse
from strongroom.session import new_run_dir
from strongroom.streaming import EpochStore, jobs


def _staged_labels(monkeypatch, *modules) -> list[str]:
    labels = []
    for module in modules:
        def noted(df, label, *args, original=module.staged):
            labels.append(label)
            return original(df, label, *args)
        monkeypatch.setattr(module, "staged", noted)
    return labels


def _batches(spark, rows):
    return {"dim_branches": branches(spark), "dim_customers": customers(spark), "dim_accounts": accounts(spark), "transaction_feed": rows}


def test_a_load_that_stopped_before_the_feed_never_judged_it(spark, monkeypatch):
    labels, wh = _staged_labels(monkeypatch, loading), fresh_warehouse(spark, "test_stopped")
    report = loading.quarantine_load(_batches(spark, feed(spark, [{}, {}])), default_calendar(spark), wh, "l1", tables=("dim_branches", "dim_customers"))
    assert {r.table_name for r in report.collect()} == {"dim_branches", "dim_customers", "dim_date"}
    assert "load-judged-dim_customers" in labels and "load-judged-transaction_feed" not in labels


def test_a_load_stores_the_feed_once_before_the_fact(spark, monkeypatch):
    labels, wh = _staged_labels(monkeypatch, loading), fresh_warehouse(spark, "test_once_stored")
    loading.quarantine_load(_batches(spark, feed(spark, [{}, {}, {"account_id": 9}])), default_calendar(spark), wh, "l1")
    assert wh.count("fact_transactions") == 2
    assert not {"load-collapsed", "posted-feed"} & set(labels)


def test_corrections_store_balances_once(spark, monkeypatch):
    labels, tables = _staged_labels(monkeypatch, corrections), fresh_tables(spark, "corrections")
    first = feed(spark, [{"transaction_id": "a"}, {"transaction_id": "b", "account_id": 2}])
    tables.publish("start", {"ledger": [tables.write(corrections.posted_by_sequence(first))]})
    later = feed(spark, [{"transaction_id": "a", "amount": None, "ingested_at": T0 + dt.timedelta(days=1)}])
    assert corrections.correct_transactions(tables, first.unionByName(later)).count() == 1
    assert tables.read("ledger").count() == 2 and not {"rows-to-post", "posted-anew"} & set(labels)


def test_the_extract_does_not_sort_transactions(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        wide = extracts.transaction_detail(feed(spark, [{}, {"account_id": None}]), accounts(spark), customers(spark), branches(spark), default_calendar(spark))
        plan = wide._jdf.queryExecution().sparkPlan().toString()
        assert wide.count() == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin [account_id" in plan


@pytest.mark.parametrize("hours", [0, 1])
def test_flags_of_a_busy_account_need_no_group_in_python(spark, monkeypatch, hours):
    def grouped(*args, **kwargs):
        raise AssertionError("the rows of an account met in one task")
    monkeypatch.setattr("pyspark.sql.pandas.group_ops.PandasGroupedOpsMixin.applyInPandasWithState", grouped)
    rows = feed(spark, [{"amount": 1000 if i == 30 else 1, "ingested_at": T0 + dt.timedelta(hours=i * hours)} for i in range(40)])
    work = new_run_dir(spark, "test_busy")
    rows.write.parquet(f"{work}/source")
    store = EpochStore(spark, f"{work}/store")
    jobs.anomaly_flag_stream(spark, f"{work}/source", store, f"{work}/cp")
    n, total = (31, 1030) if hours else (40, 1039)
    assert [(r.n_so_far, r.mean_so_far) for r in jobs.anomaly_flags(store).collect()] == [(n, total / n)]
