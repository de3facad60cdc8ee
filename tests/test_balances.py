"""Running balances: time order with peers, sequence order step by step, statements and
reconciliation, and the same answers however the work is split."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from conftest import accounts, customers, feed

from strongroom.operators import balances
from strongroom.operators.calendar import default_calendar

T1, T2 = dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 1, 10)
CASE = [
    {"txn_seq": 1, "transaction_type": "Deposit", "amount": 100, "execution_timestamp": T1},
    {"txn_seq": 2, "transaction_type": "Withdrawal", "amount": 30, "execution_timestamp": T2},
    {"txn_seq": 3, "transaction_type": "Transfer", "amount": 20, "execution_timestamp": T2},
    {"txn_seq": 4, "transaction_type": "Deposit", "amount": 5, "execution_timestamp": None},
]


def test_time_order_gives_peers_one_total_and_nulls_the_full_total(spark):
    out = balances.rolling_balances(feed(spark, CASE), accounts(spark), customers(spark)).collect()
    got = sorted((r.amount, r.calculated_rolling_balance) for r in out)
    assert got == [(Decimal("5.00"), Decimal("55.00")), (Decimal("20.00"), Decimal("50.00")),
                   (Decimal("30.00"), Decimal("50.00")), (Decimal("100.00"), Decimal("100.00"))]


def test_one_timestamp_shows_the_final_balance_everywhere(spark):
    rows = [dict(r, execution_timestamp=T1) for r in CASE]
    out = balances.rolling_balances(feed(spark, rows), accounts(spark), customers(spark)).collect()
    assert {r.calculated_rolling_balance for r in out} == {Decimal("55.00")}


def test_sequence_posting_steps_row_by_row(spark):
    out = balances.post_balances(feed(spark, CASE)).orderBy("txn_seq").collect()
    assert [r.post_transaction_balance for r in out] == [Decimal(x) for x in ("100.00", "70.00", "50.00", "55.00")]


def test_rolling_balances_need_an_existing_owner(spark):
    rows = [dict(r, account_id=None) for r in CASE] + [dict(r, account_id=2) for r in CASE]
    dims = accounts(spark, [(1, 1, "Checking", True, None), (2, None, "Savings", True, None)])
    assert balances.rolling_balances(feed(spark, rows), dims, customers(spark)).count() == 0


def _random_feed(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ts = None if rnd.random() < 0.05 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randrange(0, 200))
        rows.append({"txn_seq": rnd.randrange(1, 300), "account_id": rnd.choice([1, 1, 1, 2, None]),
                     "transaction_type": rnd.choice(["Deposit", "Withdrawal", "Fee", "deposit"]),
                     "amount": Decimal(rnd.randrange(-500, 100000)) / 100, "execution_timestamp": ts,
                     "ingested_at": dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 5000))})
    return feed(spark, rows)


def _brute_post(rows):
    out, totals = [], {}
    keyed = sorted(rows, key=lambda r: (r.txn_seq, r.ingested_at, r.transaction_id, r.transaction_type, r.amount))
    for r in keyed:
        v = r.amount if r.transaction_type == "Deposit" else -r.amount
        totals[r.account_id] = totals.get(r.account_id, Decimal(0)) + v
        out.append((r.transaction_id, totals[r.account_id]))
    return sorted(out)


def test_posting_matches_a_plain_loop_at_any_split(spark):
    df = _random_feed(spark)
    want = _brute_post(df.collect())
    for parts, bucket in ((1, 1 << 20), (7, 16), (3, 1)):
        got = balances.post_balances(df.repartition(parts), bucket_size=bucket)
        assert sorted((r.transaction_id, r.post_transaction_balance) for r in got.collect()) == want


def test_time_order_matches_a_plain_loop_at_any_split(spark):
    df = _random_feed(spark, seed=9)
    rows = [r for r in df.collect() if r.account_id in (1, 2)]
    want = []
    for r in rows:
        peers = [x for x in rows if x.account_id == r.account_id and (
            r.execution_timestamp is None or (x.execution_timestamp is not None
                                              and x.execution_timestamp <= r.execution_timestamp))]
        total = sum((x.amount if x.transaction_type == "Deposit" else -x.amount) for x in peers)
        want.append((r.account_id, str(r.execution_timestamp), r.transaction_type, r.amount, total))
    for parts in (1, 5):
        out = balances.rolling_balances(df.repartition(parts), accounts(spark), customers(spark)).collect()
        got = [(r.account_id, str(r.execution_timestamp), r.transaction_type, r.amount, r.calculated_rolling_balance)
               for r in out]
        assert sorted(got) == sorted(want)


def test_monthly_statements_chain_openings(spark):
    rows = [{"date_id": 20240105, "amount": 100}, {"date_id": 20240210, "amount": 30, "transaction_type": "Fee"},
            {"date_id": 20240212, "amount": 5}, {"date_id": 20240230, "amount": 999}]
    out = balances.account_monthly_statements(feed(spark, rows), accounts(spark), default_calendar(spark))
    got = [(r.month, r.n_rows, r.opening_balance, r.closing_balance) for r in out.orderBy("month").collect()]
    assert got == [(1, 1, Decimal("0.00"), Decimal("100.00")), (2, 2, Decimal("100.00"), Decimal("75.00"))]


def test_reconciliation_lists_accounts_with_untimed_rows(spark):
    rows = [{"amount": 10}, {"amount": 4, "execution_timestamp": None, "transaction_type": "Fee"},
            {"account_id": 2, "amount": 3}]
    got = balances.balance_reconciliation(feed(spark, rows)).collect()
    assert [(r.account_id, r.posted_final, r.time_final, r.null_time_rows, r.difference) for r in got] == [
        (1, Decimal("6.00"), Decimal("10.00"), 1, Decimal("-4.00"))]


def test_incremental_posting_continues_and_skips_stored_ids(spark):
    stored = feed(spark, [{"transaction_id": "a", "amount": 10}, {"transaction_id": "b", "amount": 5}])
    arrivals = feed(spark, [
        {"transaction_id": "b", "amount": 5},
        {"transaction_id": "c", "amount": 1, "ingested_at": dt.datetime(2024, 5, 1)},
        {"transaction_id": "c", "amount": 1, "ingested_at": dt.datetime(2024, 5, 2)},
        {"transaction_id": "d", "amount": 2, "transaction_type": "Fee", "ingested_at": dt.datetime(2024, 5, 3)},
    ])
    got = balances.incremental_posting(stored, arrivals).orderBy("ingested_at").collect()
    assert [(r.transaction_id, r.post_transaction_balance) for r in got] == [
        ("c", Decimal("16.00")), ("d", Decimal("14.00"))]


def test_earliest_copy_wins(spark):
    rows = [{"transaction_id": "x", "amount": 1, "ingested_at": dt.datetime(2024, 1, 2)},
            {"transaction_id": "x", "amount": 2, "ingested_at": dt.datetime(2024, 1, 1)}]
    got = balances.earliest_copies(feed(spark, rows)).collect()
    assert [(r.transaction_id, r.amount) for r in got] == [("x", Decimal("2.00"))]


def test_ties_post_by_id_then_branch_and_day(spark):
    at = dt.datetime(2024, 5, 1)
    same = {"txn_seq": 1, "ingested_at": at, "transaction_id": "x"}
    rows = feed(spark, [{**same, "branch_id": 2, "amount": 1}, {**same, "branch_id": 1, "amount": 7, "transaction_type": "Fee"},
                        {**same, "branch_id": 1, "date_id": None, "amount": 20}])
    found = balances.post_balances(rows).collect()
    assert {r.amount: r.post_transaction_balance for r in found} == {20: 20, 7: 13, 1: 14}


def test_arrivals_of_one_instant_post_by_sequence_and_id(spark):
    at = {"txn_seq": 5, "ingested_at": dt.datetime(2024, 5, 1)}
    arrivals = feed(spark, [{**at, "transaction_id": "b", "amount": 9}, {**at, "transaction_id": "a", "amount": 5, "transaction_type": "Fee"}])
    found = balances.incremental_posting(feed(spark, [{"transaction_id": "old", "amount": 0}]), arrivals).collect()
    assert {r.transaction_id: r.post_transaction_balance for r in found} == {"a": -5, "b": 4}
