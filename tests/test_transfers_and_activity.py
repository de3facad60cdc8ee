"""Matching of transfers and activity before transactions, against plain searches. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from conftest import T0, feed
from strongroom.operators.activity import activity_before_transaction
from strongroom.operators.transfers import match_transfers

DAY = dt.timedelta(days=1)


def made_up_rows(n: int, seed: int) -> list[dict]:
    draw = random.Random(seed)
    hours = [0, 0, 1, 5, 23, 24, 25, 47, 48]
    return [{"account_id": draw.choice([1, 1, 1, 2, 3, None]), "amount": draw.choice(["5.00", "5.00", "7.50", "0.00", "-5.00"]),
             "transaction_type": draw.choice(["Transfer", "Deposit", "Transfer", "Deposit", "Fee", "deposit"]),
             "execution_timestamp": draw.choice([None] + [T0 + dt.timedelta(hours=h, microseconds=draw.choice([0, 0, 1, 999_999])) for h in hours * 3])}
            for _ in range(n)]


def plain_pairs(rows) -> set[tuple]:
    usable = [r for r in rows if r.account_id is not None and r.execution_timestamp is not None and r.amount > 0]
    fitting = sorted((d.execution_timestamp - t.execution_timestamp, t.execution_timestamp, t.transaction_id, d.transaction_id)
                     for t in usable if t.transaction_type == "Transfer" for d in usable
                     if d.transaction_type == "Deposit" and d.amount == t.amount and d.account_id != t.account_id
                     and dt.timedelta(0) <= d.execution_timestamp - t.execution_timestamp <= DAY)
    taken, pairs = set(), set()
    for _, _, transfer, deposit in fitting:
        if not {transfer, deposit} & taken:
            taken |= {transfer, deposit}
            pairs.add((transfer, deposit))
    return pairs


def test_transfers_pair_as_in_a_search_over_all_candidates(spark):
    for seed in (1, 2, 3):
        rows = feed(spark, made_up_rows(300, seed))
        later_copy = rows.limit(20).selectExpr("* except (amount, ingested_at)", "CAST(9 AS DECIMAL(18,2)) amount",
                                               "ingested_at + INTERVAL 9 DAY ingested_at").select(rows.columns)
        found = match_transfers(rows.unionByName(later_copy)).collect()
        expected = plain_pairs(rows.collect())
        assert len(expected) > 10 and len(found) == len(expected)
        assert {(r.transfer_id, r.deposit_id) for r in found} == expected
        by_id = {r.transaction_id: r for r in rows.collect()}
        for r in found:
            t, d = by_id[r.transfer_id], by_id[r.deposit_id]
            assert r[2:] == (t.account_id, d.account_id, t.amount, t.execution_timestamp, d.execution_timestamp)


def test_transfers_without_partners(spark):
    assert match_transfers(feed(spark, [{"transaction_type": "Transfer"}, {"account_id": 1}])).count() == 0
    assert match_transfers(feed(spark, [{}]).limit(0)).count() == 0


def test_activity_covers_the_day_before_and_not_the_moment_itself(spark):
    rows = feed(spark, made_up_rows(150, 4))
    given = [r for r in rows.collect() if r.account_id is not None and r.execution_timestamp is not None]

    def plain(r):
        before = [o for o in given if o.account_id == r.account_id and r.execution_timestamp - DAY <= o.execution_timestamp < r.execution_timestamp]
        out = sum((o.amount for o in before if o.transaction_type != "Deposit"), Decimal(0))
        return r.transaction_id, len(before), sum((o.amount for o in before), Decimal(0)), out, max((o.amount for o in before), default=None)

    found = activity_before_transaction(rows).collect()
    assert sorted((r.transaction_id, *r[4:]) for r in found) == sorted(map(plain, given))
