"""Shared fixtures: one local session, the test-data folder, and builders of small tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from strongroom.schemas import LANDING_SCHEMAS
from strongroom.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strongroom-test-"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return f"{data_dir}/odd"


T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def feed(spark, rows: list[dict]):
    """Feed rows from dicts; omitted columns get plain defaults (a valid branch, day and time)."""
    out = []
    for i, r in enumerate(rows):
        base = {
            "transaction_id": f"t{i:05d}", "txn_seq": i + 1, "account_id": 1, "branch_id": 1, "date_id": 20240301,
            "transaction_type": "Deposit", "amount": Decimal("1.00"), "execution_timestamp": T0 + dt.timedelta(minutes=i),
            "ingested_at": T0 + dt.timedelta(minutes=i, seconds=30),
        }
        base.update(r)
        if isinstance(base["amount"], (int, float, str)):
            base["amount"] = Decimal(str(base["amount"]))
        out.append(tuple(base[f.name] for f in LANDING_SCHEMAS["transaction_feed"].fields))
    return spark.createDataFrame(out, LANDING_SCHEMAS["transaction_feed"])


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, LANDING_SCHEMAS[name])


def branches(spark):
    return table(spark, "dim_branches", [(1, "BR-0001", "Alpha", "Aton"), (2, "BR-0002", "Beta", "Bton")])


def accounts(spark, rows=None):
    return table(spark, "dim_accounts", rows or [(1, 1, "Checking", True, dt.date(2024, 1, 1)),
                                                 (2, 2, "Savings", True, dt.date(2024, 1, 1))])


def customers(spark, rows=None):
    return table(spark, "dim_customers", rows or [(1, "Ann Example", "ann@example.com", "Low", None),
                                                  (2, "Bo Example", "bo@example.com", "High", None)])
