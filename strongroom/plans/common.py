"""What every job needs: the landing tables, the calendar and a warehouse to write into."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators.calendar import default_calendar
from strongroom.session import checkpoint_root, new_run_dir
from strongroom.sources.files import read_landing
from strongroom.sources.published import PublishedTables
from strongroom.sources.warehouse import Warehouse

LOAD_TS = "2026-12-31 23:00:00"
"""Load time stamped on records a job creates, fixed so reruns give the same tables."""

AS_OF = "2026-12-31"
"""Business date of generated records."""

SEED = 20240101
"""Seed of repeatable draws."""


class Landing:
    """The landing tables of one delivery, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.root, name)

    @property
    def feed(self) -> DataFrame:
        return self.table("transaction_feed")

    @property
    def branches(self) -> DataFrame:
        return self.table("dim_branches")

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customers")

    @property
    def accounts(self) -> DataFrame:
        return self.table("dim_accounts")

    @property
    def disputes(self) -> DataFrame:
        return self.table("dispute_cases")

    @property
    def signups(self) -> DataFrame:
        return self.table("customer_signups")

    @property
    def account_updates(self) -> DataFrame:
        return self.table("account_updates")

    @property
    def new_branches(self) -> DataFrame:
        return self.table("new_branches")

    @cached_property
    def calendar(self) -> DataFrame:
        return default_calendar(self.spark)


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new, empty warehouse database in its own folder under the shared checkpoint folder."""
    location = new_run_dir(spark, label)
    return Warehouse(spark, f"wh_{label}_{uuid.uuid4().hex[:10]}", location)


def fresh_tables(spark: SparkSession, label: str) -> PublishedTables:
    """New tables that change together, under the shared checkpoint folder."""
    return PublishedTables(spark, new_run_dir(spark, label))


REPORTS = "strongroom_reports"
"""Database under whose fixed names users find the latest snapshots, the live alerts and the fraud model."""


def reports_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, REPORTS, f"{checkpoint_root(spark)}/strongroom/reports")
