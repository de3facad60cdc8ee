"""Warehouse objects, snapshots against live views, typed reads, and streams with a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import accounts, branches, customers, feed
from pyspark.sql import functions as F
from strongroom.operators.calendar import default_calendar
from strongroom.operators.loading import UnfitBalance, load_star_schema
from strongroom.plans.common import fresh_warehouse
from strongroom.plans.warehouse import (RejectedBatch, append_table, refresh_dashboards, register_alert_view,
                                        reset_tables, warehouse_bootstrap)
from strongroom.schemas import LANDING_SCHEMAS
from strongroom.session import new_run_dir
from strongroom.sources.files import SchemaMismatch, read_table
from strongroom.streaming import EpochStore
from strongroom.streaming import jobs


def test_bootstrap_twice_gives_the_same_empty_typed_warehouse(spark):
    wh = fresh_warehouse(spark, "test_boot")
    wh.overwrite(customers(spark), "dim_customers")
    first = sorted(warehouse_bootstrap(wh).collect())
    second = sorted(warehouse_bootstrap(wh).collect())
    assert first == second
    assert [(r.object_name, r.n_columns, r.n_rows) for r in first if r.kind == "view"] == [
        ("vw_salami_slicing_alerts", 3, 0)]
    assert {r.n_rows for r in first} == {0}


def test_reset_twice_succeeds(spark):
    wh = fresh_warehouse(spark, "test_reset")
    wh.overwrite(branches(spark), "dim_branches")
    assert {r.object_name for r in reset_tables(wh).collect() if r.existed} == {"dim_branches"}
    assert not any(r.existed or r.exists for r in reset_tables(wh).collect())


def test_snapshot_is_stale_until_refreshed_and_the_view_is_live(spark):
    wh = fresh_warehouse(spark, "test_snap")
    wh.overwrite(branches(spark), "dim_branches")
    wh.overwrite(accounts(spark), "dim_accounts")
    wh.overwrite(customers(spark), "dim_customers")
    wh.overwrite(feed(spark, [{"amount": "0.02"}] * 3), "fact_transactions")
    cal = default_calendar(spark)
    refresh_dashboards(wh, cal)
    wh.append(feed(spark, [{"amount": "0.02", "transaction_id": "late"}]), "fact_transactions")
    assert wh.table("mvw_daily_branch_activity").first().total_transactions == 3
    assert wh.count("vw_salami_slicing_alerts") == 1
    refresh_dashboards(wh, cal)
    assert wh.table("mvw_daily_branch_activity").first().total_transactions == 4
    register_alert_view(wh)


def test_append_numbers_omitted_keys_and_matches_by_name(spark):
    wh = fresh_warehouse(spark, "test_append")
    wh.overwrite(customers(spark, [(1, "Ann Example", "ann@example.com", "Low", None), (9, "Old", "twice@example.com", None, None),
                                   (9, None, "twice@example.com", None, None)]), "dim_customers")
    batch = spark.createDataFrame([("new@example.com", "Cy Example", None), ("next@example.com", "Di Example", "High")],
                                  "email string, full_name string, risk_tier string")
    assert tuple(append_table(wh, "dim_customers", batch, "2026-01-01 00:00:00").first()) == ("dim_customers", 3, 2, 5)
    added = wh.table("dim_customers").where("customer_id > 9").orderBy("customer_id").collect()
    assert [(r.customer_id, r.email, r.risk_tier, str(r.created_at)) for r in added] == [
        (10, "new@example.com", None, "2026-01-01 00:00:00"), (11, "next@example.com", "High", "2026-01-01 00:00:00")]
    with pytest.raises(ValueError):
        append_table(wh, "dim_customers", batch.withColumnRenamed("email", "mail"))


@pytest.mark.parametrize("bad, rule", [
    ((5, "Ed", "ann@example.com"), "unique:email"), ((1, "Ed", "ed@example.com"), "primary_key:customer_id"),
    ((5, None, "ed@example.com"), "not_null:full_name"), ((5, "E" * 101, "ed@example.com"), "length:full_name"),
    ((4, "Ed", "ed@example.com"), "primary_key:customer_id")])
def test_one_bad_row_refuses_the_batch_whole(spark, bad, rule):
    wh = fresh_warehouse(spark, "test_append")
    wh.overwrite(customers(spark), "dim_customers")
    batch = spark.createDataFrame([(4, "Cy", "cy@example.com"), bad], "customer_id long, full_name string, email string")
    with pytest.raises(RejectedBatch, match=rule):
        append_table(wh, "dim_customers", batch)
    assert wh.count("dim_customers") == 2


def test_appended_accounts_need_their_owner(spark):
    wh = fresh_warehouse(spark, "test_append")
    wh.overwrite(customers(spark), "dim_customers")
    wh.overwrite(accounts(spark), "dim_accounts")
    batch = spark.sql("SELECT 2L AS customer_id, 'Savings' AS account_type, DATE '2026-01-01' AS opened_date")
    assert append_table(wh, "dim_accounts", batch).first().rows_after == 3
    with pytest.raises(RejectedBatch, match="foreign_key:customer_id"):
        append_table(wh, "dim_accounts", batch.withColumn("customer_id", F.lit(77).cast("long")))


def test_one_drifted_file_among_many_is_named(spark):
    schema = LANDING_SCHEMAS["transaction_feed"]
    for change in (lambda df: df.drop("ingested_at"), lambda df: df.withColumn("date_id", F.col("date_id").cast("long"))):
        path = f"{new_run_dir(spark, 'test read')}/feed"
        feed(spark, [{}] * 6).repartition(3).write.parquet(path)
        assert read_table(spark, path, schema).count() == 6
        change(feed(spark, [{}])).coalesce(1).write.mode("append").parquet(path)
        with pytest.raises(SchemaMismatch, match="part-.*parquet: (missing column ingested_at|column date_id is bigint)"):
            read_table(spark, path, schema)


def test_typed_read_refuses_drifted_files(spark):
    path = f"{new_run_dir(spark, 'test_read')}/feed"
    feed(spark, [{}]).drop("ingested_at").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, LANDING_SCHEMAS["transaction_feed"])
    path2 = f"{new_run_dir(spark, 'test_read')}/feed"
    one = feed(spark, [{}])
    one.withColumn("amount", one["amount"].cast("double")).write.parquet(path2)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path2, LANDING_SCHEMAS["transaction_feed"])


def _stage(df, source, lo, hi):
    part = df.where((df.ingested_at >= lo) & (df.ingested_at < hi))
    part.coalesce(1).write.mode("append").parquet(source)


def test_ingest_stores_ties_and_late_rows_across_files_once(spark):
    base = dt.datetime(2024, 3, 1)
    at = {"a": 2, "b": 2, "c": 1, "d": 3}
    df = feed(spark, [{"transaction_id": k, "ingested_at": base + dt.timedelta(hours=h)} for k, h in at.items()])
    work = new_run_dir(spark, "test_ingest")
    store = EpochStore(spark, f"{work}/store")
    for ids in (["a"], ["b", "c", "d"], ["a", "c"]):
        df.where(df.transaction_id.isin(ids)).coalesce(1).write.mode("append").parquet(f"{work}/source")
        jobs.ingest_stream(spark, f"{work}/source", accounts(spark), branches(spark), default_calendar(spark), store, f"{work}/cp")
    assert sorted(r.transaction_id for r in jobs.ingested_fact(store).collect()) == ["a", "b", "c", "d"]


def test_a_balance_beyond_its_digits_stops_the_load_before_any_write(spark):
    wh = fresh_warehouse(spark, "test_balance")
    rows = feed(spark, [{"amount": "9000000000000.00"}, {"amount": "9000000000000.00"}])
    batches = {"dim_branches": branches(spark), "dim_customers": customers(spark), "dim_accounts": accounts(spark),
               "transaction_feed": rows}
    with pytest.raises(UnfitBalance):
        load_star_schema(batches, default_calendar(spark), wh, "2026-01-01 00:00:00")
    assert not wh.exists("dim_branches")


def test_reports_keep_their_name_when_they_run_again(spark, sf0001):
    from strongroom.plans import reports

    first = reports.transaction_anomalies_job(spark, sf0001).count()
    again = reports.transaction_anomalies_job(spark, sf0001).count()
    assert first == again == spark.table("strongroom_reports.mvw_transaction_anomalies").count()
    alerts = reports.salami_slicing_alerts_job(spark, sf0001).count()
    assert alerts == spark.table("strongroom_reports.vw_salami_slicing_alerts").count() > 0


def test_anomaly_flags_rest_on_what_arrived_so_far(spark):
    base = dt.datetime(2024, 3, 1)
    rows = [(1, 10, 0), (1, 10, 1), (1, 100, 2), (1, 10, 2), (2, 9, 3), (1, 500, 3), (1, 100, 4), (None, 999, 4), (2, 1, 5)]
    df = feed(spark, [{"account_id": a, "amount": m, "ingested_at": base + dt.timedelta(hours=h)} for a, m, h in rows])
    work = new_run_dir(spark, "test_flags")
    store = EpochStore(spark, f"{work}/store")
    for low, high in ((0, 3), (3, 6)):
        _stage(df, f"{work}/source", base + dt.timedelta(hours=low), base + dt.timedelta(hours=high))
        jobs.anomaly_flag_stream(spark, f"{work}/source", store, f"{work}/cp")
    found = {(r.transaction_id, r.n_so_far, r.mean_so_far) for r in jobs.anomaly_flags(store).collect()}
    assert found == {("t00002", 4, 32.5), ("t00005", 5, 126.0)}


def test_a_day_is_emitted_once_however_often_the_stream_runs(spark):
    base = dt.datetime(2024, 3, 1)
    df = feed(spark, [{"date_id": 20240301, "ingested_at": base}, {"date_id": 20240301, "ingested_at": base + dt.timedelta(days=1)},
                      {"date_id": 20240309, "ingested_at": base + dt.timedelta(days=8)}, {"date_id": 20240301, "ingested_at": base + dt.timedelta(days=9)}])
    work = new_run_dir(spark, "test_late")
    store = EpochStore(spark, f"{work}/store")
    seen = []
    for low, high in ((0, 1), (1, 2), (2, 9), (9, 10)):
        _stage(df, f"{work}/source", base + dt.timedelta(days=low), base + dt.timedelta(days=high))
        jobs.late_tolerant_activity_stream(spark, f"{work}/source", branches(spark), default_calendar(spark), store, f"{work}/cp")
        seen.append(sorted((r.full_date.day, r.total_transactions, r.late_rows) for r in jobs.late_tolerant_activity(store).collect()))
    assert seen == [[(1, 1, 0)], [(1, 2, 0)], [(1, 2, 0), (9, 1, 0)], [(1, 2, 1), (9, 1, 0)]]
    assert [r.full_date.day for r in store.read("emitted", jobs.ACTIVITY_SCHEMA).collect()] == [1]


def test_quarantined_rows_load_once_when_their_account_arrives(spark):
    df = feed(spark, [{"transaction_id": "a"}, {"transaction_id": "b", "account_id": 7, "amount": "2.50"}, {"transaction_id": "c", "account_id": 8},
                      {"transaction_id": "d", "account_id": 7, "branch_id": None}])
    work = new_run_dir(spark, "test_replay")
    store = EpochStore(spark, f"{work}/store")
    df.write.parquet(f"{work}/source")
    calendar = default_calendar(spark)
    jobs.ingest_stream(spark, f"{work}/source", accounts(spark), branches(spark), calendar, store, f"{work}/cp")
    assert sorted(r.transaction_id for r in jobs.quarantined(store).collect()) == ["b", "c", "d"]
    known = accounts(spark).unionByName(accounts(spark, [(7, 1, "Savings", True, None)]))
    first = jobs.replay_quarantine(store, known, branches(spark), calendar).collect()
    assert {r.transaction_id: r.loaded for r in first} == {"b": True, "c": False, "d": False}
    again = jobs.replay_quarantine(store, known, branches(spark), calendar).collect()
    assert {r.transaction_id: r.loaded for r in again} == {"c": False, "d": False}
    fact = {r.transaction_id: r for r in jobs.ingested_fact(store).collect()}
    assert set(fact) == {"a", "b"} and jobs.ingested_fact(store).count() == 2
    given = df.where("transaction_id = 'b'").first()
    assert (fact["b"].amount, fact["b"].execution_timestamp) == (given.amount, given.execution_timestamp)
