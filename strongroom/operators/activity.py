"""Time-based activity: hourly velocity per account, bursts of back-to-back transactions, and
arrival delays.

Bursts are gap-based sessions. A per-account window would put the settlement account in one
task, so sessions are found over distinct timestamps bucketed by day: a gap test within each
(account, day), with the previous day's last timestamp carried across the boundary, and the
session start carried the same way. Every window holds one account-day or one account's days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.dates import clock_micros, hour_start
from strongroom.schemas import FEED_MONEY, SUM_MONEY
from strongroom.session import staged

BURST_GAP_SECONDS = 30 * 60
"""Largest gap between consecutive executions inside one burst."""


def _timed(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("account_id").isNotNull() & F.col("execution_timestamp").isNotNull())


def hourly_account_velocity(feed: DataFrame, lateness_days: int = 1) -> DataFrame:
    """Rows, amount and distinct amounts per account and clock hour of execution.

    A row that arrives more than ``lateness_days`` after its hour ends counts nowhere, as a
    stream closing each hour after that lateness would drop it.
    """
    rows = _timed(feed).withColumn("window_start", hour_start("execution_timestamp"))
    closes = F.col("window_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {int(lateness_days)} DAY")
    on_time = rows.where(F.col("ingested_at") <= closes)
    per_amount = on_time.groupBy("account_id", "window_start", "amount").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    return per_amount.groupBy("account_id", "window_start").agg(
        F.sum("n").alias("n_rows"),
        F.sum("s").cast(SUM_MONEY).alias("total_amount"),
        F.count(F.lit(1)).alias("n_distinct_amounts"),
    )


HOURLY_ACCOUNT_VELOCITY_SQL = """
WITH r AS (SELECT account_id, date_trunc('hour', execution_timestamp) AS window_start, amount, ingested_at
           FROM transaction_feed WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL)
SELECT account_id, window_start, COUNT(*) AS n_rows, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount,
       COUNT(DISTINCT amount) AS n_distinct_amounts
FROM r WHERE ingested_at <= window_start + INTERVAL 1 HOUR + INTERVAL 1 DAY
GROUP BY account_id, window_start
"""
"""DuckDB statement of the hourly velocity."""


def session_starts(points: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """For distinct (key, ts) points, add ``session_start``: the first timestamp of the gap-based
    session holding each point. Works per (key, day) with carried boundaries."""
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECOND")
    p = points.withColumn("_day", F.to_date(ts))
    day_last = p.groupBy(key, "_day").agg(F.max(ts).alias("_last"))
    by_day = Window.partitionBy(key).orderBy("_day")
    carried_last = day_last.select(key, "_day", F.lag("_last").over(by_day).alias("_prev_day_last"))
    in_day = Window.partitionBy(key, "_day").orderBy(ts)
    p = p.join(carried_last, [key, "_day"]).withColumn(
        "_prev", F.coalesce(F.lag(ts).over(in_day), F.col("_prev_day_last"))
    )
    p = p.withColumn("_start", F.when(F.col("_prev").isNull() | (F.col(ts) > F.col("_prev") + gap), F.col(ts)))
    p = p.withColumn("_in_day_start", F.max("_start").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    day_start = p.groupBy(key, "_day").agg(F.max("_start").alias("_day_start"))
    carried_start = day_start.select(
        key, "_day",
        F.max("_day_start").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    return p.join(carried_start, [key, "_day"]).select(
        key, ts, F.coalesce("_in_day_start", "_carry").alias("session_start")
    )


def account_burst_sessions(feed: DataFrame, min_rows: int = 5, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Runs of at least ``min_rows`` transactions on one account, each at most ``gap_seconds``
    after the previous (equal timestamps join), with their span, total and distinct amounts."""
    rows = _timed(feed)
    per_amount = rows.groupBy("account_id", "execution_timestamp", "amount").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")
    )
    points = per_amount.select("account_id", "execution_timestamp").distinct()
    starts = session_starts(points, "account_id", "execution_timestamp", gap_seconds)
    tagged = per_amount.join(starts, ["account_id", "execution_timestamp"])
    per_session_amount = tagged.groupBy("account_id", "session_start", "amount").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("execution_timestamp").alias("e")
    )
    sessions = per_session_amount.groupBy("account_id", "session_start").agg(
        F.max("e").alias("session_end"),
        F.sum("n").alias("n_rows"),
        F.sum("s").cast(SUM_MONEY).alias("total_amount"),
        F.count(F.lit(1)).alias("n_distinct_amounts"),
    )
    return sessions.where(F.col("n_rows") >= min_rows).select(
        "account_id", "session_start", "session_end", "n_rows", "total_amount", "n_distinct_amounts"
    )


ACCOUNT_BURST_SESSIONS_SQL = """
WITH r AS (SELECT account_id, execution_timestamp AS ts, amount FROM transaction_feed
           WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL),
d AS (SELECT DISTINCT account_id, ts FROM r),
g AS (SELECT account_id, ts, LAG(ts) OVER (PARTITION BY account_id ORDER BY ts) AS prev FROM d),
s AS (SELECT account_id, ts, SUM(CASE WHEN prev IS NULL OR ts > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY account_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT r.account_id, MIN(r.ts) AS session_start, MAX(r.ts) AS session_end, COUNT(*) AS n_rows,
       CAST(SUM(r.amount) AS DECIMAL(28,2)) AS total_amount, COUNT(DISTINCT r.amount) AS n_distinct_amounts
FROM r JOIN s ON r.account_id = s.account_id AND r.ts = s.ts
GROUP BY r.account_id, s.sid HAVING COUNT(*) >= 5
"""
"""DuckDB statement of the burst sessions."""


def late_arrival_report(feed: DataFrame) -> DataFrame:
    """Per execution date: rows, rows over one and thirty days late, the largest delay in whole
    seconds (rounded down), and rows that arrived before they executed."""
    micros = F.timestamp_diff("MICROSECOND", F.col("execution_timestamp"), F.col("ingested_at"))
    delay = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    rows = feed.where(F.col("execution_timestamp").isNotNull()).select(
        F.to_date("execution_timestamp").alias("execution_date"), delay.alias("d")
    )
    return rows.groupBy("execution_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("d") > 86_400, 1)).alias("n_late_1d"),
        F.count(F.when(F.col("d") > 2_592_000, 1)).alias("n_late_30d"),
        F.max("d").alias("max_delay_s"),
        F.count(F.when(F.col("d") < 0, 1)).alias("n_before"),
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT CAST(execution_timestamp AS DATE) AS execution_date,
                  CAST(floor(date_diff('microsecond', execution_timestamp, ingested_at) / 1000000.0) AS BIGINT) AS d
           FROM transaction_feed WHERE execution_timestamp IS NOT NULL)
SELECT execution_date, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE d > 86400) AS n_late_1d,
       COUNT(*) FILTER (WHERE d > 2592000) AS n_late_30d, MAX(d) AS max_delay_s,
       COUNT(*) FILTER (WHERE d < 0) AS n_before
FROM r GROUP BY execution_date
"""
"""DuckDB statement of the arrival-delay report."""


def dormant_account_reactivations(feed: DataFrame, dormant_days: int = 180, watch_days: int = 30) -> DataFrame:
    """Moments at which an account moves money again after at least ``dormant_days`` of silence,
    with the number of its rows in the ``watch_days`` from then on and the money that leaves it.

    No silence that long fits into one day, so only the first and last moment of each account's
    days are compared; rows are added up per moment before they are joined. Both sides of that join
    and its result are stored, so that Spark can split the moments of a busy account.
    """
    moments = _timed(feed).groupBy("account_id", "execution_timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("transaction_type") == "Deposit", F.lit(0)).otherwise(F.col("amount"))).alias("out"))
    days = _timed(feed).groupBy("account_id", F.to_date("execution_timestamp").alias("day")).agg(
        F.min("execution_timestamp").alias("reactivated_at"), F.max("execution_timestamp").alias("last"))
    before = F.lag("last").over(Window.partitionBy("account_id").orderBy("day"))
    starts = days.withColumn("last_active_at", before).where(
        F.col("reactivated_at") >= F.col("last_active_at") + F.expr(f"INTERVAL {int(dormant_days * 24)} HOUR")
    ).select("account_id", "reactivated_at", "last_active_at")
    watched = (F.col("execution_timestamp") >= F.col("reactivated_at")) & (
        F.col("execution_timestamp") < F.col("reactivated_at") + F.expr(f"INTERVAL {int(watch_days * 24)} HOUR"))
    after = staged(moments.join(staged(starts, "reactivations"), "account_id").where(watched), "after-reactivation")
    return after.groupBy("account_id", "reactivated_at", "last_active_at").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum("out"), F.lit(0)).cast(SUM_MONEY).alias("money_out"))


DORMANT_ACCOUNT_REACTIVATIONS_SQL = """
WITH r AS (SELECT * FROM transaction_feed WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL),
m AS (SELECT account_id, execution_timestamp AS reactivated_at,
             LAG(execution_timestamp) OVER (PARTITION BY account_id ORDER BY execution_timestamp) AS last_active_at
      FROM (SELECT DISTINCT account_id, execution_timestamp FROM r))
SELECT m.account_id, m.reactivated_at, m.last_active_at, COUNT(*) AS n_rows,
       CAST(COALESCE(SUM(r.amount) FILTER (WHERE r.transaction_type IS DISTINCT FROM 'Deposit'), 0) AS DECIMAL(28,2)) AS money_out
FROM m JOIN r ON r.account_id = m.account_id AND r.execution_timestamp >= m.reactivated_at
             AND r.execution_timestamp < m.reactivated_at + INTERVAL 30 DAY
WHERE m.reactivated_at >= m.last_active_at + INTERVAL 180 DAY
GROUP BY ALL
"""


def activity_before_transaction(feed: DataFrame, span_hours: int = 24) -> DataFrame:
    """What each transaction's account did in the ``span_hours`` before it: number of transactions,
    their amount, the money that left, and the largest amount.

    Transactions of the same moment don't count, one exactly ``span_hours`` earlier does. Time is
    cut into blocks of that length. The span reaches from somewhere in the block before to the
    moment itself, so it is the end of one block and the beginning of the next: two running totals,
    each over one account and block.
    """
    span = span_hours * 3_600_000_000
    out = F.when(F.col("transaction_type") == "Deposit", F.lit(0)).otherwise(F.col("amount"))
    rows = _timed(feed).select("transaction_id", "account_id", "execution_timestamp", "amount", out.alias("out"),
                               clock_micros("execution_timestamp").alias("at"))
    later = rows.select("account_id", "amount", "out", (F.col("at") + span).alias("at"), F.lit(False).alias("own"))
    both = rows.withColumn("own", F.lit(True)).unionByName(later, allowMissingColumns=True).withColumn("block", F.expr(f"at div {span}"))
    block = Window.partitionBy("account_id", "block")
    before = block.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rest = block.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def total(value: str) -> Column:
        parts = [F.coalesce(F.sum(F.when(F.col("own") == own, F.col(value))).over(window), F.lit(0)) for own, window in ((True, before), (False, rest))]
        return (parts[0] + parts[1]).cast(SUM_MONEY)

    n = [F.count(F.when(F.col("own") == own, 1)).over(window) for own, window in ((True, before), (False, rest))]
    largest = [F.max(F.when(F.col("own") == own, F.col("amount"))).over(window) for own, window in ((True, before), (False, rest))]
    return both.select("*", (n[0] + n[1]).alias("n_before"), total("amount").alias("amount_before"), total("out").alias("money_out_before"),
                       F.greatest(*largest).cast(FEED_MONEY).alias("largest_before")).where("own").select(
        "transaction_id", "account_id", "execution_timestamp", "amount", "n_before", "amount_before", "money_out_before", "largest_before")


ACTIVITY_BEFORE_TRANSACTION_SQL = """
SELECT transaction_id, account_id, execution_timestamp, amount, COUNT(*) OVER earlier AS n_before,
       CAST(COALESCE(SUM(amount) OVER earlier, 0) AS DECIMAL(28,2)) AS amount_before,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 'Deposit' THEN 0 ELSE amount END) OVER earlier, 0) AS DECIMAL(28,2)) AS money_out_before,
       MAX(amount) OVER earlier AS largest_before
FROM transaction_feed WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL
WINDOW earlier AS (PARTITION BY account_id ORDER BY execution_timestamp
                   RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
"""DuckDB statement of the activity before each transaction."""
