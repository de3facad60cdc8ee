"""Tables that change together: archiving of closed years and the history of accounts. All rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import T0, accounts, customers, feed, table
from strongroom.operators.archiving import account_balances, archive_closed_years
from strongroom.operators.calendar import default_calendar
from strongroom.operators.corrections import correct_transactions, posted_by_sequence
from strongroom.operators.history import account_versions, take_in_records, transactions_with_past_owner
from strongroom.plans.common import fresh_tables
from strongroom.sources.published import PublishedTables

KEEP_FROM = dt.date(2026, 1, 1)


class Stopped(Exception):
    """Stands for a run that ends at a write."""


def stop_at(monkeypatch, step: int) -> None:
    """Lets the given write of a change fail, counted over folders and the final row."""
    calls = Counter()
    for name in ("write", "publish"):
        def stopped(*args, original=getattr(PublishedTables, name), **kwargs):
            calls["all"] += 1
            if calls["all"] == step:
                raise Stopped
            return original(*args, **kwargs)
        monkeypatch.setattr(PublishedTables, name, stopped)


def ledger_rows(spark):
    return feed(spark, [{"date_id": 20240105, "amount": 5}, {"date_id": 20251231, "amount": 2, "transaction_type": "Fee"},
                        {"date_id": 20260101, "amount": 7}, {"date_id": None, "account_id": 2}, {"date_id": 20240230, "account_id": None},
                        {"date_id": 20240105, "account_id": None, "transaction_id": "same"}, {"date_id": 20240105, "amount": 5, "txn_seq": 1}])


@pytest.mark.parametrize("step", [1, 2, 3, 99])
def test_archiving_leaves_every_row_in_one_table_wherever_it_stops(spark, monkeypatch, step):
    tables, calendar = fresh_tables(spark, "archive"), default_calendar(spark)
    tables.publish("ledger", {"ledger": [tables.write(ledger_rows(spark))]})
    before = Counter(map(tuple, tables.read("ledger").collect()))
    with monkeypatch.context() as patched:
        stop_at(patched, step)
        try:
            archive_closed_years(tables, calendar, KEEP_FROM)
        except Stopped:
            assert Counter(map(tuple, tables.read("ledger").collect())) == before and "archive" not in tables.folders()
    for _ in range(2):
        report = {r.account_id: tuple(r)[1:] for r in archive_closed_years(tables, calendar, KEEP_FROM).collect()}
        assert report == {1: (3, 1, Decimal(8), Decimal(15)), 2: (0, 1, Decimal(0), Decimal(1)), None: (1, 1, Decimal(1), Decimal(2))}
        ledger, archive = (list(map(tuple, tables.read(name).collect())) for name in ("ledger", "archive"))
        assert Counter(ledger + archive) == before and len(archive) == 4


def test_a_later_year_is_added_to_the_archive(spark):
    tables, calendar = fresh_tables(spark, "archive"), default_calendar(spark)
    tables.publish("ledger", {"ledger": [tables.write(ledger_rows(spark).where("date_id IN (20240105, 20251231)"))]})
    archive_closed_years(tables, calendar, dt.date(2025, 1, 1))
    archive_closed_years(tables, calendar, KEEP_FROM)
    assert tables.read("ledger").count() == 0 and tables.read("archive").count() == 4
    assert {r.account_id: r.final_balance for r in account_balances(tables).collect()} == {1: Decimal(8), None: Decimal(1)}


def updates(spark):
    late, later = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    opened = dt.date(2024, 1, 1)
    rows = [(5, 1, 1, "Checking", True, opened, T0), (6, 1, 2, "Checking", True, opened, late), (6, 1, 2, "Checking", True, opened, late),
            (8, 1, None, "Checking", True, opened, later), (7, 1, 2, "checking", True, opened, later), (9, 7, 2, "Credit", None, opened, late)]
    return table(spark, "account_updates", rows), late, later


def test_records_that_change_something_open_versions(spark):
    records, late, later = updates(spark)
    found = sorted((r.account_id, r.version, r.customer_id, r.account_type, r.valid_from, r.valid_to)
                   for r in account_versions(accounts(spark), records).collect())
    assert found == [(1, 1, 1, "Checking", None, late), (1, 2, 2, "Checking", late, later), (1, 3, 2, "checking", later, later),
                     (1, 4, None, "Checking", later, None), (2, 1, 2, "Savings", None, None), (7, 1, 2, "Credit", None, None)]


def test_history_is_the_same_however_the_records_arrive(spark, monkeypatch):
    records, _, _ = updates(spark)
    whole = Counter(map(tuple, account_versions(accounts(spark), records).collect()))
    tables = fresh_tables(spark, "history")
    take_in_records(tables, accounts(spark), records.where("delivery_id > 6"))
    with monkeypatch.context() as patched:
        stop_at(patched, 3)
        with pytest.raises(Stopped):
            take_in_records(tables, accounts(spark), records)
    for _ in range(2):
        assert Counter(map(tuple, take_in_records(tables, accounts(spark), records).collect())) == whole


def test_transactions_keep_the_owner_of_their_time(spark):
    records, late, later = updates(spark)
    rows = feed(spark, [{"execution_timestamp": late - dt.timedelta(microseconds=1)}, {"execution_timestamp": late}, {"execution_timestamp": later},
                        {"execution_timestamp": None}, {"account_id": None}, {"account_id": 55}, {"account_id": 7}])
    found = transactions_with_past_owner(rows, account_versions(accounts(spark), records), customers(spark)).orderBy("transaction_id").collect()
    assert [(r.version, r.customer_id, r.full_name) for r in found] == [
        (1, 1, "Ann Example"), (2, 2, "Bo Example"), (4, None, None), (None,) * 3, (None,) * 3, (None,) * 3, (1, 2, "Bo Example")]


def test_corrections_change_only_what_was_delivered_again(spark):
    rows = [{"transaction_id": "a", "amount": 10}, {"transaction_id": "b", "amount": 1}, {"transaction_id": "c", "account_id": 2, "amount": 4},
            {"transaction_id": "d", "account_id": 3}]
    again = [{"transaction_id": "a", "amount": 30, "account_id": 2, "txn_seq": 1}, {"transaction_id": "d", "account_id": 3, "txn_seq": 4}]
    first = feed(spark, rows)
    later = feed(spark, [{**row, "ingested_at": T0 + dt.timedelta(days=9), "execution_timestamp": T0 + dt.timedelta(minutes=at)} for row, at in zip(again, (0, 3))])
    tables = fresh_tables(spark, "corrections")
    tables.publish("start", {"ledger": [tables.write(posted_by_sequence(first))]})
    found = [tuple(r) for r in correct_transactions(tables, first.unionByName(later)).collect()]
    assert found == [("a", 1, 2, "Deposit", "Deposit", 10, 30, 10, 30)]
    for _ in range(2):
        ledger = {r.transaction_id: (r.account_id, r.post_transaction_balance) for r in tables.read("ledger").collect()}
        assert ledger == {"a": (2, 30), "b": (1, 1), "c": (2, 34), "d": (3, 1)}
        assert correct_transactions(tables, first.unionByName(later)).count() == 0
