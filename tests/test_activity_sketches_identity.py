"""Bursts, hourly velocity, sketches, samples, deliveries and identity clusters, each checked
against a plain Python version on small rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from conftest import feed, table

from strongroom.operators import activity, deliveries, identity

BASE = dt.datetime(2024, 5, 1, 23, 30)


def _brute_sessions(rows, gap=dt.timedelta(minutes=30), min_rows=5):
    out = []
    for acct in {r.account_id for r in rows}:
        mine = sorted((r for r in rows if r.account_id == acct), key=lambda r: r.execution_timestamp)
        run = [mine[0]]
        for r in mine[1:]:
            if r.execution_timestamp - run[-1].execution_timestamp > gap:
                out.append(run)
                run = []
            run.append(r)
        out.append(run)
    return sorted((s[0].account_id, s[0].execution_timestamp, s[-1].execution_timestamp, len(s),
                   sum(r.amount for r in s), len({r.amount for r in s})) for s in out if len(s) >= min_rows)


def test_bursts_match_a_plain_scan_across_midnight(spark):
    rnd = random.Random(5)
    rows, t = [], BASE
    for i in range(300):
        t = t + dt.timedelta(minutes=rnd.choice([0, 5, 10, 29, 30, 31, 45, 200]))
        rows.append({"account_id": rnd.choice([1, 2]), "execution_timestamp": t, "amount": rnd.choice([1, 2, 3])})
    rows += [{"account_id": 1, "execution_timestamp": None}, {"account_id": None}]
    df = feed(spark, rows)
    want = _brute_sessions([r for r in df.collect() if r.account_id and r.execution_timestamp])
    got = sorted(tuple(r) for r in activity.account_burst_sessions(df.repartition(3)).collect())
    assert got == want and len(want) > 3


def test_hourly_velocity_drops_rows_more_than_a_day_late(spark):
    rows = [{"execution_timestamp": dt.datetime(2024, 1, 1, 10, 5), "ingested_at": dt.datetime(2024, 1, 2, 11, 0)},
            {"execution_timestamp": dt.datetime(2024, 1, 1, 10, 50), "ingested_at": dt.datetime(2024, 1, 2, 11, 1)},
            {"execution_timestamp": dt.datetime(2024, 1, 1, 10, 59), "amount": 2,
             "ingested_at": dt.datetime(2024, 1, 1, 11, 0)}]
    got = activity.hourly_account_velocity(feed(spark, rows)).collect()
    assert [(r.window_start, r.n_rows, r.total_amount, r.n_distinct_amounts) for r in got] == [
        (dt.datetime(2024, 1, 1, 10), 2, Decimal("3.00"), 2)]


def test_late_arrival_rounds_delays_down(spark):
    rows = [{"execution_timestamp": dt.datetime(2024, 1, 1), "ingested_at": dt.datetime(2023, 12, 31, 23, 59, 59, 500000)},
            {"execution_timestamp": dt.datetime(2024, 1, 1), "ingested_at": dt.datetime(2024, 1, 3)}]
    r = activity.late_arrival_report(feed(spark, rows)).first()
    assert (r.n_rows, r.n_late_1d, r.n_before, r.max_delay_s) == (2, 1, 1, 172800)


def test_deliveries_keep_first_copy_and_flag_conflicts(spark):
    rows = [{"transaction_id": "a", "txn_seq": 1, "ingested_at": dt.datetime(2024, 1, 2)},
            {"transaction_id": "a", "txn_seq": 1, "ingested_at": dt.datetime(2024, 1, 1)},
            {"transaction_id": "b", "txn_seq": 2, "amount": 1}, {"transaction_id": "b", "txn_seq": 2, "amount": 2}]
    rows = [dict(r, execution_timestamp=BASE) for r in rows]
    got = {r.transaction_id: (r.ingested_at, r.n_copies, r.conflicting)
           for r in deliveries.deduplicate_deliveries(feed(spark, rows)).collect()}
    assert got["a"] == (dt.datetime(2024, 1, 1), 2, False) and got["b"][1:] == (2, True)


def test_dispute_matching(spark):
    rows = feed(spark, [{"transaction_id": "a", "account_id": 4}])
    cases = table(spark, "dispute_cases", [(1, "a", 5, BASE, "x", "fraud"), (2, "zz", None, BASE, None, None),
                                           (3, "a", None, BASE, None, None)])
    got = {r.case_id: (r.matched, r.txn_account_id, r.account_mismatch)
           for r in deliveries.dispute_case_matching(cases, rows).collect()}
    assert got == {1: (True, 4, True), 2: (False, None, None), 3: (True, 4, None)}


def _union_find(n_edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in n_edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_identity_clusters_match_union_find(spark):
    # Invented people for the test; names and emails are made up.
    cust = table(spark, "dim_customers", [
        (1, "Ann  Lee", "ann@x.example", None, None), (2, "ann lee", "other@x.example", None, None),
        (3, "Cy Dee", " ANN@x.example", None, None), (4, "Eve Fox", "eve@x.example", None, None),
        (5, "Gus Ham", "gus@x.example", None, None), (6, None, None, None, None), (7, "Ida Jo", "ida@x.example", None, None),
    ])
    forms = table(spark, "customer_signups", [(1, "Gus Ham", "eve@x.example", None, "Checking", BASE),
                                             (2, None, "ida@x.example", None, "Checking", BASE)])
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in identity.customer_identity_clusters(cust, forms).collect()}
    find = _union_find([(1, 2), (1, 3), (4, 5)])
    want = {}
    for c in range(1, 8):
        want[c] = find(c)
    sizes = {}
    for c, root in want.items():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {c: (root, sizes[root]) for c, root in want.items()}


def test_components_follow_long_chains(spark):
    n = 200
    nodes = spark.range(1, n + 1).withColumnRenamed("id", "customer_id")
    edges = [(i, i + 1) for i in range(1, n)] + [(i + 1, i) for i in range(1, n)]
    comps = identity.connected_components(nodes, spark.createDataFrame(edges, "src long, dst long"))
    assert {r.component for r in comps.collect()} == {1}


def test_time_buckets_do_not_depend_on_the_session_zone(spark):
    rows = [{"execution_timestamp": dt.datetime(2024, 3, 10, 1, 40) + dt.timedelta(minutes=17 * i),
             "ingested_at": dt.datetime(2024, 3, 10, 2, 0) + dt.timedelta(minutes=17 * i), "amount": i % 3 + 1}
            for i in range(40)]
    df = feed(spark, rows)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append((sorted(tuple(r) for r in activity.hourly_account_velocity(df).collect()),
                            sorted(tuple(r) for r in activity.account_burst_sessions(df).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
    assert {r[1] for r in results[0][0]} >= {dt.datetime(2024, 3, 10, 2)}


def test_a_long_shuffled_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(3).shuffle(order)
    nodes = spark.createDataFrame([(i,) for i in range(1001)], "customer_id long")
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    found = identity.connected_components(nodes, edges).groupBy("component").count().collect()
    assert sorted(tuple(r) for r in found) == [(0, 1000), (1000, 1)]


def test_merging_takes_the_first_known_value_of_each_column(spark):
    """Made-up customers: 1 and 2 are one person, 3 another."""
    customers = spark.createDataFrame(
        [(1, None, "a@x", None, None), (2, "Ann", "b@x", "High", None), (3, "Bo", None, "Low", None)],
        "customer_id long, full_name string, email string, risk_tier string, created_at timestamp_ntz")
    clusters = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 3, 1)], "customer_id long, cluster_id long, cluster_size long")
    accounts = spark.createDataFrame([(10, 2), (11, 2), (12, 1), (13, None), (14, 99)], "account_id long, customer_id long")
    rows = identity.merged_customers(customers, clusters, accounts).orderBy("customer_id").collect()
    assert [tuple(row) for row in rows] == [(1, "Ann", "a@x", "High", None, 2, 3), (3, "Bo", None, "Low", None, 1, 0)]
    owners = {row.account_id: row.customer_id for row in identity.reowned_accounts(accounts, clusters).collect()}
    assert owners == {10: 1, 11: 1, 12: 1, 13: None, 14: 99}
