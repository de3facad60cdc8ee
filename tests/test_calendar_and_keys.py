"""Calendar, surrogate keys, UUIDs, key lookups and key draws."""

from __future__ import annotations

import datetime as dt
import re

from conftest import feed, table

from strongroom.operators import keys
from strongroom.operators.calendar import calendar_covering, calendar_dimension


def test_default_calendar(spark):
    cal = calendar_dimension(spark)
    rows = {r.date_id: r for r in cal.collect()}
    assert len(rows) == 1096 and sum(r.is_weekend for r in rows.values()) == 312
    sat = rows[20240106]
    assert (sat.month_name, sat.day_of_week, sat.quarter, sat.is_weekend) == ("January", "Saturday", 1, True)
    assert 20240229 in rows and 20250229 not in rows


def test_calendar_widens_to_the_feed_and_ignores_nulls(spark):
    ts = feed(spark, [{"execution_timestamp": dt.datetime(2023, 12, 30, 5)}, {"execution_timestamp": None},
                      {"execution_timestamp": dt.datetime(2023, 12, 30, 6)}])
    cal = calendar_covering(spark, ts)
    assert cal.count() == 1098 and cal.agg({"date_id": "min"}).first()[0] == 20231230


def test_surrogate_keys_are_dense_after_the_stored_maximum_at_any_split(spark):
    df = spark.range(0, 997).selectExpr("id % 13 AS grp", "id AS v")
    for parts in (1, 6):
        keyed = keys.assign_surrogate_keys(df.repartition(parts), "k", ["grp", "v"], after=50, num_partitions=5)
        got = sorted((r.grp, r.v, r.k) for r in keyed.collect())
        assert [k for _, _, k in got] == list(range(51, 51 + 997))


def test_repeatable_uuids(spark):
    df = spark.range(0, 50).selectExpr("id % 10 AS txn_seq")
    rows = keys.row_uuids(df, ["txn_seq"]).collect()
    by_value = {}
    for r in rows:
        assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r.row_uuid)
        by_value.setdefault(r.txn_seq, set()).add(r.row_uuid)
    assert all(len(v) == 1 for v in by_value.values()) and len({next(iter(v)) for v in by_value.values()}) == 10
    random_ids = [r.row_uuid for r in keys.row_uuids(df).collect()]
    assert len(set(random_ids)) == 50


def test_resolve_keys_exact_email(spark):
    stored = table(spark, "dim_customers", [(5, "A", "a@x.example", None, None), (3, "B", "a@x.example", None, None),
                                            (9, "C", "A@x.example", None, None)])
    kids = spark.createDataFrame([(1, "a@x.example"), (2, "A@X.example"), (3, None)], "signup_row long, email string")
    got = {r.signup_row: (r.customer_id, r.n_matches) for r in keys.resolve_keys(kids, stored, "email",
                                                                                  "customer_id").collect()}
    assert got == {1: (3, 2), 2: (None, 0), 3: (None, 0)}


def test_drawn_keys_exist_and_are_repeatable(spark):
    rows = feed(spark, [{"txn_seq": i} for i in range(600)])
    dims = table(spark, "dim_branches", [(b, f"BR-{b:04d}", "R", "C") for b in (3, 5, 8)])
    a = keys.draw_keys(rows, dims, "branch_id", seed=4).select("transaction_id", "branch_id").collect()
    b = keys.draw_keys(rows.repartition(5), dims, "branch_id", seed=4).select("transaction_id", "branch_id").collect()
    assert sorted(a) == sorted(b)
    counts = {}
    for r in a:
        counts[r.branch_id] = counts.get(r.branch_id, 0) + 1
    assert set(counts) == {3, 5, 8} and all(abs(c - 200) < 6 * (600 * (1 / 3) * (2 / 3)) ** 0.5 for c in counts.values())
