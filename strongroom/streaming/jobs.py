"""Streaming jobs over the arriving feed.

* ``branch_activity_stream`` keeps the daily branch cash-flow matrix current (stateful
  aggregation, update mode; each epoch stores the cells it changed).
* ``salami_alert_stream`` keeps per-account count and amount range in state; an account alerts
  once it has four rows of one amount and stops when a different amount arrives.
* ``anomaly_flag_stream`` flags each arriving row against its account's mean over everything
  that has arrived so far.
* ``ingest_stream`` writes the first copy of each transaction to the fact, validated, and sends
  failing first copies to quarantine.
* ``late_tolerant_activity_stream`` closes each posting day after an allowed lateness, emits
  its totals once, and sets rows arriving after the close aside.

Anomaly flags and late tolerance read what earlier epochs stored; epochs are in arrival order because the source
delivers files oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongroom.functions.dates import hour_start, wall_clock
from strongroom.functions.ids import WHOLE_ROW_JSON
from strongroom.operators.balances import first_copy, running_sum
from strongroom.operators.quality import length_violation, money_overflow
from strongroom.operators.reports import branch_day_rows, cash_flow_aggregates
from strongroom.schemas import LANDING_SCHEMAS, MONEY, SUM_MONEY
from strongroom.session import staged
from strongroom.streaming.feed import feed_stream, run_available
from strongroom.streaming.store import EpochStore


def _latest(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns of each key's latest epoch."""
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("epoch"))
    return df.groupBy(*keys).agg(last.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


ACTIVITY_SCHEMA = T.StructType([
    T.StructField("full_date", T.DateType()), T.StructField("branch_code", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("total_transactions", T.LongType()),
    T.StructField("total_deposits", SUM_MONEY), T.StructField("total_outflows", SUM_MONEY),
    T.StructField("net_daily_flow", SUM_MONEY),
])
ACTIVITY_KEYS = ["full_date", "branch_code", "region"]
ACTIVITY_VALUES = ["total_transactions", "total_deposits", "total_outflows", "net_daily_flow"]


def branch_activity_stream(spark: SparkSession, source_dir: str, branches: DataFrame, calendar: DataFrame,
                           store: EpochStore, checkpoint_dir: str) -> None:
    """Run the live cash-flow matrix over everything that has arrived in ``source_dir``."""
    rows = branch_day_rows(feed_stream(spark, source_dir), branches, calendar)
    matrix = rows.groupBy(*ACTIVITY_KEYS).agg(*cash_flow_aggregates())

    def store_changes(batch: DataFrame, epoch: int) -> None:
        store.write(batch.select(*ACTIVITY_SCHEMA.fieldNames()), "activity", epoch)

    run_available(matrix, store_changes, checkpoint_dir, "branch_activity", output_mode="update")


def current_branch_activity(store: EpochStore) -> DataFrame:
    """The matrix as of the last processed arrival."""
    return _latest(store.read("activity", ACTIVITY_SCHEMA), ACTIVITY_KEYS, ACTIVITY_VALUES)


ACCOUNT_STATE_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("total_transactions", T.LongType()),
    T.StructField("lo", T.DecimalType(18, 2)), T.StructField("hi", T.DecimalType(18, 2)),
])


def salami_alert_stream(spark: SparkSession, source_dir: str, store: EpochStore, checkpoint_dir: str) -> None:
    """Per-account count and amount range, kept in stream state; each epoch stores the
    accounts it changed."""
    state = feed_stream(spark, source_dir).groupBy("account_id").agg(
        F.count("account_id").alias("total_transactions"), F.min("amount").alias("lo"), F.max("amount").alias("hi")
    )

    def store_changes(batch: DataFrame, epoch: int) -> None:
        store.write(batch.select(*ACCOUNT_STATE_SCHEMA.fieldNames()), "accounts", epoch)

    run_available(state, store_changes, checkpoint_dir, "salami_alerts", output_mode="update")


def open_salami_alerts(store: EpochStore, min_count: int = 4) -> DataFrame:
    """Accounts alerting now: at least ``min_count`` rows, all of one amount, busiest first."""
    latest = _latest(store.read("accounts", ACCOUNT_STATE_SCHEMA), ["account_id"], ["total_transactions", "lo", "hi"])
    return (
        latest.where((F.col("total_transactions") >= min_count) & (F.col("lo") == F.col("hi")))
        .select("account_id", "total_transactions", F.lit(0.0).alias("amount_variance"))
        .orderBy(F.desc("total_transactions"), "account_id")
    )


FLAG_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)), T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("n_so_far", T.LongType()), T.StructField("mean_so_far", T.DoubleType()),
])


ACCOUNT_TOTAL_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("n", T.LongType()), T.StructField("total", SUM_MONEY),
])


def anomaly_flag_stream(spark: SparkSession, source_dir: str, store: EpochStore, checkpoint_dir: str,
                        factor: int = 3) -> None:
    """Flag rows whose amount is above ``factor`` times their account's mean over every row
    arrived up to the same instant (peers included); earlier flags never change.

    Each epoch stores count and total of every account. Rows are added up per account and instant, and
    the running sums go by hour, so the rows of a busy account spread over many tasks.
    """
    def flag(batch: DataFrame, epoch: int) -> None:
        rows = batch.where("account_id IS NOT NULL AND amount IS NOT NULL")
        before = store.read_epoch("account_totals", ACCOUNT_TOTAL_SCHEMA, epoch - 1)
        moments = staged(rows.groupBy("account_id", "ingested_at").agg(
            F.count(F.lit(1)).alias("n"), F.sum("amount").cast(SUM_MONEY).alias("total"), F.max("amount").alias("largest")), "arrival-moments")
        sums = moments
        for value in ("n", "total"):
            sums = running_sum(sums, ["account_id"], [F.col("ingested_at").asc_nulls_last()], value, f"{value}_here",
                               F.coalesce(hour_start("ingested_at"), F.lit("9999-12-31 23:00:00").cast("timestamp_ntz")))
        n = F.coalesce(F.col("before.n"), F.lit(0)) + F.col("sums.n_here").cast("long")
        total = (F.coalesce(F.col("before.total"), F.lit(0)) + F.col("sums.total_here")).cast(SUM_MONEY)
        reached = sums.alias("sums").join(before.alias("before"), "account_id", "left").select(
            F.col("account_id").alias("_account"), F.col("ingested_at").alias("_moment"), "largest", n.alias("n_so_far"), total.alias("total"))
        above = staged(reached.where(F.col("largest") * F.col("n_so_far") > factor * F.col("total")), "moments-above-mean")
        store.write(rows.join(above, (F.col("account_id") == F.col("_account")) & F.col("ingested_at").eqNullSafe(F.col("_moment"))).where(
            F.col("amount") * F.col("n_so_far") > factor * above["total"]).select(
            "transaction_id", "account_id", "amount", "ingested_at", "n_so_far",
            (above["total"].cast("double") / F.col("n_so_far")).alias("mean_so_far")), "flags", epoch)
        store.write(before.unionByName(moments.select("account_id", "n", "total")).groupBy("account_id").agg(
            F.sum("n").alias("n"), F.sum("total").cast(SUM_MONEY).alias("total")), "account_totals", epoch)

    run_available(feed_stream(spark, source_dir), flag, checkpoint_dir, "anomaly_flags")


def anomaly_flags(store: EpochStore) -> DataFrame:
    return store.read("flags", FLAG_SCHEMA).drop("epoch")


FACT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("txn_seq", T.LongType()),
    T.StructField("account_id", T.LongType()), T.StructField("branch_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()), T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", MONEY), T.StructField("execution_timestamp", T.TimestampNTZType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("row_json", T.StringType()),
])


def judge_first_copies(rows: DataFrame, accounts: DataFrame, branches: DataFrame, calendar: DataFrame) -> DataFrame:
    """``rows`` with ``reasons``: the load rules that each breaks, empty when it may enter the fact."""
    acct = accounts.select("account_id").distinct().withColumn("_a", F.lit(True))
    branch = branches.select("branch_id").distinct().withColumn("_b", F.lit(True))
    days = calendar.select("date_id").withColumn("_d", F.lit(True))
    j = rows.join(acct, "account_id", "left").join(branch, "branch_id", "left").join(days, "date_id", "left")
    reasons = F.filter(F.array(
        F.when(F.col("transaction_type").isNull(), F.lit("not_null:transaction_type")),
        F.when(F.col("amount").isNull(), F.lit("not_null:amount")),
        F.when(money_overflow("amount"), F.lit("numeric_overflow:amount")),
        F.when(length_violation("transaction_type", 30), F.lit("length:transaction_type")),
        F.when(F.col("account_id").isNull() | F.col("_a").isNull(), F.lit("foreign_key:account_id")),
        F.when(F.col("branch_id").isNull() | F.col("_b").isNull(), F.lit("foreign_key:branch_id")),
        F.when(F.col("date_id").isNull() | F.col("_d").isNull(), F.lit("foreign_key:date_id")),
    ), lambda x: x.isNotNull())
    return j.select(*rows.columns, reasons.alias("reasons"))


def _as_facts(judged: DataFrame) -> DataFrame:
    """The rows without a reason against them, with the fact's types."""
    return judged.where(F.size("reasons") == 0).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])


def ingest_stream(spark: SparkSession, source_dir: str, accounts: DataFrame, branches: DataFrame,
                  calendar: DataFrame, store: EpochStore, checkpoint_dir: str) -> None:
    """Append the first copy of every transaction to the fact when it passes the load rules,
    else to quarantine; later copies of a transaction already seen are dropped.

    Each transaction's first copy is kept in stream state (a keyed aggregate), so a micro-batch
    only touches the transactions it delivers. The state also keeps the times of the first and
    the latest micro-batch that delivered the transaction: it is new when these are the same,
    however late or early it says it arrived.
    """
    raw = feed_stream(spark, source_dir).where(F.col("transaction_id").isNotNull())
    cols = [c for c in raw.columns if c != "transaction_id"]
    firsts = raw.withColumn("_batch", F.current_timestamp()).groupBy("transaction_id").agg(
        first_copy(cols).alias("_first"), F.min("_batch").alias("_since"), F.max("_batch").alias("_latest"))

    def ingest(batch: DataFrame, epoch: int) -> None:
        fresh = batch.where("_since = _latest").select(
            "transaction_id", *[F.col(f"_first.{c}").alias(c) for c in cols]).checkpoint()
        judged = judge_first_copies(fresh, accounts, branches, calendar)
        store.write(_as_facts(judged), "fact", epoch)
        store.write(judged.where(F.size("reasons") > 0).select(
            "transaction_id", "reasons",
            F.to_json(F.struct(*[F.col(c) for c in ["transaction_id", *cols]]), WHOLE_ROW_JSON).alias("row_json")), "quarantine", epoch)

    run_available(firsts, ingest, checkpoint_dir, "ingest", output_mode="update")


def ingested_fact(store: EpochStore) -> DataFrame:
    """All transactions in the fact, those loaded from the quarantine included."""
    return store.read("fact", FACT_SCHEMA).unionByName(store.read("replayed", FACT_SCHEMA)).drop("epoch")


def quarantined(store: EpochStore) -> DataFrame:
    """The transactions that wait in the quarantine, with the values of their first copies."""
    waiting = store.read("quarantine", QUARANTINE_SCHEMA).join(
        store.read("replayed", FACT_SCHEMA).select("transaction_id"), "transaction_id", "left_anti")
    return waiting.select(F.from_json("row_json", LANDING_SCHEMAS["transaction_feed"], WHOLE_ROW_JSON).alias("row")).select("row.*")


def replay_quarantine(store: EpochStore, accounts: DataFrame, branches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Load quarantined transactions that pass the rules by now, as after missing parents arrived.

    Returns every transaction that waited, with ``loaded``. One write moves the cured ones: from then
    on they count as part of the fact and no longer as waiting, so neither a stop nor a second
    replay can load one twice.
    """
    waiting = staged(quarantined(store), "quarantine")
    cured = staged(_as_facts(judge_first_copies(waiting, accounts, branches, calendar)), "cured-transactions")
    last = store.read("replayed", FACT_SCHEMA).agg(F.max("epoch")).first()[0]
    if not cured.isEmpty():
        store.write(cured, "replayed", 0 if last is None else last + 1)
    return waiting.join(cured.select("transaction_id", F.lit(True).alias("loaded")), "transaction_id", "left").select(
        *[c for c in waiting.columns if c != "ingested_at"], F.coalesce("loaded", F.lit(False)).alias("loaded"))


LATE_ROW_SCHEMA = T.StructType(list(LANDING_SCHEMAS["transaction_feed"].fields) + [
    T.StructField("full_date", T.DateType()), T.StructField("branch_code", T.StringType()),
    T.StructField("region", T.StringType()),
])
"""Rows set aside because they arrived after their posting day closed, with the day and branch."""
MARK_SCHEMA = T.StructType([T.StructField("mark", T.TimestampNTZType())])


def _close_time(full_date: F.Column, lateness_days: int) -> F.Column:
    return F.date_add(full_date, 1 + int(lateness_days)).cast("timestamp_ntz")


def late_tolerant_activity_stream(spark: SparkSession, source_dir: str, branches: DataFrame, calendar: DataFrame,
                                  store: EpochStore, checkpoint_dir: str, lateness_days: int = 3) -> None:
    """Daily branch cash flow where a posting day closes ``lateness_days`` after it ends.

    Rows arriving before the close add to the day; rows arriving later are set aside, whole, in a
    side table. Each epoch emits the days its arrivals closed (the watermark is the latest arrival
    seen), so every day is emitted once, with its final totals.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        rows = branch_day_rows(batch, branches, calendar)
        on_time = F.col("ingested_at") < _close_time(F.col("full_date"), lateness_days)
        store.write(rows.where(~on_time).select(*LATE_ROW_SCHEMA.fieldNames()), "late_rows", epoch)
        arrived = rows.where(on_time).groupBy(*ACTIVITY_KEYS).agg(*cash_flow_aggregates())
        totals = _add_totals(store.read_epoch("ontime", ACTIVITY_SCHEMA, epoch - 1), arrived)
        store.write(totals, "ontime", epoch)
        previous = store.read_epoch("marks", MARK_SCHEMA, epoch - 1).agg(F.max("mark")).first()[0]
        latest = batch.agg(F.max("ingested_at")).first()[0]
        current = max((m for m in (previous, latest) if m is not None), default=None)
        store.write(spark.createDataFrame([(current,)], MARK_SCHEMA), "marks", epoch)
        if current is not None:
            closed = _closed_between(store.read_epoch("ontime", ACTIVITY_SCHEMA, epoch), previous, current, lateness_days)
            store.write(closed, "emitted", epoch)

    run_available(feed_stream(spark, source_dir), process, checkpoint_dir, "late_tolerant_activity")


def _add_totals(before: DataFrame, arrived: DataFrame) -> DataFrame:
    """Day-and-branch totals: the previous epoch's plus what arrived on time in this one."""
    both = before.select(*ACTIVITY_SCHEMA.fieldNames()).unionByName(arrived.select(*ACTIVITY_SCHEMA.fieldNames()))
    return both.groupBy(*ACTIVITY_KEYS).agg(
        F.sum("total_transactions").cast("long").alias("total_transactions"),
        *[F.sum(c).cast(SUM_MONEY).alias(c) for c in ACTIVITY_VALUES[1:]],
    )


def _closed_between(totals: DataFrame, previous, current, lateness_days: int) -> DataFrame:
    """Days that close after ``previous`` and at or before ``current``; None for no such bound."""
    closes = _close_time(F.col("full_date"), lateness_days)
    after = F.lit(True) if previous is None else closes > wall_clock(previous)
    return totals.where(after if current is None else after & (closes <= wall_clock(current)))


def open_days(store: EpochStore, lateness_days: int = 3) -> DataFrame:
    """Totals so far of the days that have not closed yet."""
    marks = store.read("marks", MARK_SCHEMA)
    last = marks.agg(F.max("epoch")).first()[0]
    last = -1 if last is None else last
    mark = store.read_epoch("marks", MARK_SCHEMA, last).agg(F.max("mark")).first()[0]
    return _closed_between(store.read_epoch("ontime", ACTIVITY_SCHEMA, last), mark, None, lateness_days)


def late_tolerant_activity(store: EpochStore, lateness_days: int = 3) -> DataFrame:
    """Totals of the emitted days and of those still open, with the count of late rows per day and
    branch; days with only late rows appear with zero totals."""
    emitted = store.read("emitted", ACTIVITY_SCHEMA).drop("epoch").unionByName(open_days(store, lateness_days))
    late = store.read("late_rows", LATE_ROW_SCHEMA).groupBy(*ACTIVITY_KEYS).agg(
        F.count(F.lit(1)).alias("late_rows"))
    zero = F.lit(0).cast(SUM_MONEY)
    joined = emitted.join(late, ACTIVITY_KEYS, "full")
    return joined.select(
        *ACTIVITY_KEYS,
        F.coalesce("total_transactions", F.lit(0)).cast("long").alias("total_transactions"),
        F.coalesce("total_deposits", zero).alias("total_deposits"),
        F.coalesce("total_outflows", zero).alias("total_outflows"),
        F.coalesce("net_daily_flow", zero).alias("net_daily_flow"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
    )

