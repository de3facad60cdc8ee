"""Running balances: posting in sequence order, time-ordered running totals, monthly statements,
reconciliation of the two, and incremental posting of new arrivals.

A plain ``Window.partitionBy(account)`` puts a whole account in one task, and the settlement
account alone can hold a large share of the ledger. ``running_sum`` therefore splits every key
into buckets of its ordering (a sequence range or a clock hour): bucket totals are accumulated
per key (few rows), each bucket runs its own window, and the two are added. No task ever holds
more than one bucket of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.dates import hour_start
from strongroom.functions.money import deposit_amount, signed_amount
from strongroom.schemas import SUM_MONEY
from strongroom.session import staged

SEQUENCE_BUCKET = 1 << 20
"""Posting sequence numbers per bucket when posting balances."""

_LAST_HOUR = "9999-12-31 23:00:00"
"""Bucket of rows without an execution time: after every real hour."""


def running_sum(df: DataFrame, keys: list[str], order: list[Column], value: str, out: str,
                bucket: Column) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per ``keys`` in ``order``, one step per row.

    ``bucket`` must never be NULL and must not decrease along ``order`` within a key. NULL keys
    form a group of their own.
    """
    parts = []
    for k in keys:
        parts += [F.col(k).isNull().alias(f"_n_{k}"), F.coalesce(F.col(k), F.lit(0).cast(df.schema[k].dataType)).alias(f"_k_{k}")]
    part_cols = [c for k in keys for c in (f"_n_{k}", f"_k_{k}")]
    b = df.select("*", *parts, bucket.alias("_bucket"))
    totals = b.groupBy(*part_cols, "_bucket").agg(F.sum(value).alias("_bt"))
    before = Window.partitionBy(*part_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part_cols, "_bucket", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off")
    )
    ordered = Window.partitionBy(*part_cols, "_bucket").orderBy(*order)
    within = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = b.withColumn("_in", F.sum(value).over(within))
    joined = inner.join(offsets, [*part_cols, "_bucket"])
    return joined.withColumn(out, (F.col("_off") + F.col("_in")).cast(SUM_MONEY)).drop(
        *part_cols, "_bucket", "_in", "_off"
    )


FEED_ORDER = ["txn_seq", "ingested_at", "transaction_id", "branch_id", "date_id", "transaction_type", "amount",
              "execution_timestamp"]
"""Total posting order: sequence, then arrival; the remaining columns only order rows that would
otherwise tie, so identical rows are the only interchangeable ones."""


def post_balances(fact: DataFrame, bucket_size: int = SEQUENCE_BUCKET) -> DataFrame:
    """Every row with ``post_transaction_balance``: per account (NULL is one group), starting at
    zero, each row's signed amount applied in posting-sequence order, one step per row."""
    v = fact.withColumn("_v", signed_amount())
    bucket = F.expr(f"txn_seq div {int(bucket_size)}")
    posted = running_sum(v, ["account_id"], [F.col(c).asc_nulls_first() for c in FEED_ORDER], "_v",
                         "post_transaction_balance", bucket)
    return posted.select(*fact.columns, "post_transaction_balance")


POST_BALANCES_SQL = """
SELECT transaction_id, txn_seq, account_id, branch_id, date_id, transaction_type, amount,
       execution_timestamp, ingested_at,
       CAST(SUM(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END) OVER (
           PARTITION BY account_id
           ORDER BY txn_seq, ingested_at NULLS FIRST, transaction_id NULLS FIRST, branch_id NULLS FIRST, date_id NULLS FIRST,
                    transaction_type NULLS FIRST, amount NULLS FIRST, execution_timestamp NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS post_transaction_balance
FROM transaction_feed
"""
"""DuckDB statement of sequence-order posting."""


def moment_sums(fact: DataFrame) -> DataFrame:
    """Signed amount per account and execution time; rows without a time form a moment of their own."""
    return fact.where(F.col("account_id").isNotNull()).groupBy("account_id", "execution_timestamp").agg(
        F.sum(signed_amount()).cast(SUM_MONEY).alias("moved"))


def owner_names(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored owners of each account, with how many it has. A plain table, so that Spark can split
    the rows of a busy account when they meet it."""
    owners = accounts.select("account_id", "customer_id").join(customers.select("customer_id", "full_name"), "customer_id")
    counts = owners.groupBy("account_id").agg(F.count(F.lit(1)).alias("owners"))
    return staged(owners.join(counts, "account_id").select("account_id", "full_name", "owners"), "account-owners")


def balances_at_rows(rows: DataFrame, sums: DataFrame) -> DataFrame:
    """``rows`` with ``balance``: their account's signed total up to their moment, NULL last, from its ``moment_sums``."""
    bucket = F.coalesce(hour_start("execution_timestamp"), F.lit(_LAST_HOUR).cast("timestamp_ntz"))
    totals = running_sum(sums, ["account_id"], [F.col("execution_timestamp").asc_nulls_last()], "moved", "balance", bucket).select(
        F.col("account_id").alias("_account"), F.col("execution_timestamp").alias("_moment"), "balance")
    return rows.join(totals, (F.col("account_id") == F.col("_account")) & F.col("execution_timestamp").eqNullSafe(F.col("_moment"))).drop(
        "_account", "_moment")


def rolling_balances(fact: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """The running signed total per account in execution-time order; rows with equal timestamps
    are peers and share one total, and NULL timestamps sort last, showing the full total.

    Rows count once per stored owner of their account; accounts without an owner are left out.
    Amounts are added up per account and moment first, so the running sum never sees raw rows and
    however many rows share a moment (or have none), they do not gather in one window. Owners join
    last and from a stored table, so Spark can split a busy account there.
    """
    return balances_at_rows(fact, moment_sums(fact)).join(owner_names(accounts, customers), "account_id").select(
        "account_id", "full_name", "execution_timestamp", "transaction_type", "amount",
        (F.col("balance") * F.col("owners")).cast(SUM_MONEY).alias("calculated_rolling_balance"))


def account_monthly_statements(fact: DataFrame, accounts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per account and month with activity: opening balance, money in, money out, closing
    balance. The opening balance accumulates the account's earlier months (at most the months of
    the calendar). Rows are added up per account and day before any join or window."""
    daily = fact.groupBy("account_id", "date_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(deposit_amount()).alias("money_in"),
        F.sum(F.when(F.col("transaction_type") == "Deposit", F.lit(0)).otherwise(F.col("amount"))).alias("money_out"),
    )
    monthly = daily.join(accounts.select("account_id"), "account_id").join(
        calendar.select("date_id", "year", "month"), "date_id"
    ).groupBy("account_id", "year", "month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("money_in").cast(SUM_MONEY).alias("money_in"),
        F.sum("money_out").cast(SUM_MONEY).alias("money_out"),
    )
    earlier = Window.partitionBy("account_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("money_in") - F.col("money_out")).over(earlier), F.lit(0)).cast(SUM_MONEY)
    return monthly.withColumn("opening_balance", opening).select(
        "account_id", "year", "month", "n_rows", "opening_balance", "money_in", "money_out",
        (F.col("opening_balance") + F.col("money_in") - F.col("money_out")).cast(SUM_MONEY).alias("closing_balance"),
    )


ACCOUNT_MONTHLY_STATEMENTS_SQL = """
WITH cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id,
                    CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
             FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)),
m AS (SELECT f.account_id, c.year, c.month, COUNT(*) AS n_rows,
             SUM(CASE WHEN f.transaction_type = 'Deposit' THEN f.amount ELSE 0 END) AS money_in,
             SUM(CASE WHEN f.transaction_type = 'Deposit' THEN 0 ELSE f.amount END) AS money_out
      FROM transaction_feed f JOIN dim_accounts a ON f.account_id = a.account_id
      JOIN cal c ON f.date_id = c.date_id GROUP BY f.account_id, c.year, c.month),
o AS (SELECT *, COALESCE(SUM(money_in - money_out) OVER (PARTITION BY account_id ORDER BY year, month
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening FROM m)
SELECT account_id, year, month, n_rows, CAST(opening AS DECIMAL(28,2)) AS opening_balance,
       CAST(money_in AS DECIMAL(28,2)) AS money_in, CAST(money_out AS DECIMAL(28,2)) AS money_out,
       CAST(opening + money_in - money_out AS DECIMAL(28,2)) AS closing_balance
FROM o
"""
"""DuckDB statement of the monthly statements."""


def balance_reconciliation(fact: DataFrame) -> DataFrame:
    """Accounts whose sequence-posted final balance differs from the time-ordered final balance.

    The posted final is the signed sum of all rows; the time-ordered final covers only rows with
    an execution time (zero when there are none). They differ exactly by the NULL-time rows, so
    one aggregation finds every disagreement.
    """
    g = fact.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.sum(signed_amount()).cast(SUM_MONEY).alias("posted_final"),
        F.coalesce(F.sum(F.when(F.col("execution_timestamp").isNotNull(), signed_amount())), F.lit(0))
        .cast(SUM_MONEY).alias("time_final"),
        F.count(F.when(F.col("execution_timestamp").isNull(), F.lit(1))).alias("null_time_rows"),
    )
    return g.where(F.col("posted_final") != F.col("time_final")).withColumn(
        "difference", (F.col("posted_final") - F.col("time_final")).cast(SUM_MONEY)
    )


BALANCE_RECONCILIATION_SQL = """
WITH g AS (SELECT account_id,
                  CAST(SUM(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END) AS DECIMAL(28,2)) AS posted_final,
                  CAST(COALESCE(SUM(CASE WHEN execution_timestamp IS NULL THEN NULL
                                         WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END), 0) AS DECIMAL(28,2)) AS time_final,
                  COUNT(*) FILTER (WHERE execution_timestamp IS NULL) AS null_time_rows
           FROM transaction_feed WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT account_id, posted_final, time_final, null_time_rows,
       CAST(posted_final - time_final AS DECIMAL(28,2)) AS difference
FROM g WHERE posted_final <> time_final
"""
"""DuckDB statement of the reconciliation."""


COPY_ORDER = ["ingested_at", "txn_seq", "account_id", "branch_id", "date_id", "transaction_type", "amount",
              "execution_timestamp"]
"""Which copy of a transaction counts as its first: the earliest arrival; copies arriving at the
same instant are ordered by their remaining columns (NULL first), so the choice is repeatable."""

COPY_ORDER_SQL = ", ".join(f"{c} NULLS FIRST" for c in COPY_ORDER)
"""The same order as a SQL ORDER BY list."""


def first_copy(cols: list[str]) -> F.Column:
    """Aggregate giving the first copy's ``cols`` as a struct, under ``COPY_ORDER``."""
    order = [c for c in COPY_ORDER if c in cols]
    rest = [c for c in cols if c not in order]
    return F.min(F.struct(*[F.col(c) for c in order + rest]))


def earliest_copies(feed: DataFrame) -> DataFrame:
    """One row per transaction_id: its first copy under ``COPY_ORDER``. A partial aggregate, so
    a hot group of copies never gathers in one task."""
    cols = [c for c in feed.columns if c != "transaction_id"]
    return feed.groupBy("transaction_id").agg(first_copy(cols).alias("_first")).select(
        "transaction_id", *[F.col(f"_first.{c}").alias(c) for c in cols])


def incremental_posting(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Post a new batch after the stored ledger.

    ``stored`` holds the rows already posted; ``arrivals`` the newly delivered rows. Arrivals
    whose transaction_id is already stored are skipped, and only the earliest copy of each new
    transaction is kept. Each account (NULL is one group) continues from the signed sum of its
    stored rows, and batch rows apply in order of arrival, then sequence.
    """
    fresh = arrivals.join(stored.select("transaction_id").distinct(), "transaction_id", "left_anti")
    batch = earliest_copies(fresh).withColumn("_v", signed_amount())
    opening = stored.groupBy("account_id").agg(F.sum(signed_amount()).alias("_open"))
    order = [F.col(c).asc_nulls_first() for c in ("ingested_at", "txn_seq", "transaction_id")]
    posted = running_sum(batch, ["account_id"], order, "_v", "_run", hour_start("ingested_at"))
    opening = opening.select(F.col("account_id").alias("_acct"), "_open")
    joined = posted.join(opening, posted["account_id"].eqNullSafe(opening["_acct"]), "left")
    return joined.select(
        *arrivals.columns, (F.coalesce(F.col("_open"), F.lit(0)) + F.col("_run")).cast(SUM_MONEY).alias("post_transaction_balance"),
    )


def incremental_posting_sql(cutoff: str) -> str:
    """DuckDB statement of incremental posting for one cutoff timestamp."""
    return f"""
WITH s AS (SELECT * FROM transaction_feed WHERE ingested_at < TIMESTAMP '{cutoff}'),
b AS (SELECT * FROM transaction_feed WHERE ingested_at >= TIMESTAMP '{cutoff}'
      AND transaction_id NOT IN (SELECT transaction_id FROM s)),
e AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY {COPY_ORDER_SQL}) AS rn FROM b) WHERE rn = 1),
o AS (SELECT account_id, SUM(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END) AS opening
      FROM s GROUP BY account_id)
SELECT e.transaction_id, e.account_id, e.txn_seq, e.transaction_type, e.amount, e.ingested_at,
       CAST(COALESCE(o.opening, 0) + SUM(CASE WHEN e.transaction_type = 'Deposit' THEN e.amount ELSE -e.amount END)
            OVER (PARTITION BY e.account_id ORDER BY e.ingested_at, e.txn_seq, e.transaction_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS post_transaction_balance
FROM e LEFT JOIN o ON e.account_id IS NOT DISTINCT FROM o.account_id
"""


def average_daily_balances(fact: DataFrame, accounts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Average, lowest and closing daily balance per account and month, and the days below zero.

    Months run from an account's first posting to the end of the calendar. A balance stands until
    the next day with postings, so each account has one row per such day and month it lasts into,
    not one per calendar day.
    """
    daily = fact.groupBy("account_id", "date_id").agg(F.sum(signed_amount()).alias("net"))
    posted = daily.join(accounts.select("account_id"), "account_id").join(
        calendar.select("date_id", "full_date"), "date_id")
    ahead = Window.partitionBy("account_id").orderBy("full_date")
    end = calendar.agg(F.date_add(F.max("full_date"), 1)).first()[0]
    standing = posted.select(
        "account_id", "full_date", F.sum("net").over(ahead).cast(SUM_MONEY).alias("balance"),
        F.lead("full_date").over(ahead).alias("next"), F.lag("full_date").over(ahead).isNull().alias("is_first"),
    ).select("account_id", F.explode(F.filter(F.array(
        F.struct(F.trunc("full_date", "month").alias("start"), F.col("full_date").alias("stop"),
                 F.lit(0).cast(SUM_MONEY).alias("balance"), F.col("is_first").alias("stands")),
        F.struct(F.col("full_date").alias("start"), F.coalesce("next", F.lit(end)).alias("stop"), "balance",
                 F.lit(True).alias("stands")),
    ), lambda part: part["stands"] & (part["start"] < part["stop"]))).alias("part")).select("account_id", "part.*")
    months = standing.withColumn("first_day", F.explode(F.sequence(
        F.trunc("start", "month"), F.trunc(F.date_sub("stop", 1), "month"), F.expr("INTERVAL 1 MONTH"))))
    days = F.datediff(F.least("stop", F.add_months("first_day", 1)), F.greatest("start", "first_day"))
    return months.withColumn("days", days).groupBy("account_id", "first_day").agg(
        F.sum(F.col("balance") * F.col("days")).cast("double").alias("total"), F.sum("days").alias("n_days"),
        F.min("balance").alias("lowest_balance"), F.max_by("balance", "start").alias("closing_balance"),
        F.sum(F.when(F.col("balance") < 0, F.col("days")).otherwise(0)).cast("int").alias("days_overdrawn"),
    ).select("account_id", F.year("first_day").alias("year"), F.month("first_day").alias("month"),
             (F.col("total") / F.col("n_days")).alias("average_balance"), "lowest_balance", "closing_balance", "days_overdrawn")


AVERAGE_DAILY_BALANCES_SQL = """
WITH days AS (SELECT CAST(day AS DATE) AS day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id
              FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(day)),
net AS (SELECT account_id, day, SUM(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END) AS net
        FROM transaction_feed JOIN days USING (date_id) WHERE account_id IN (SELECT account_id FROM dim_accounts) GROUP BY ALL),
every_day AS (SELECT f.account_id, d.day, SUM(COALESCE(net, 0)) OVER (PARTITION BY f.account_id ORDER BY d.day) AS balance
              FROM (SELECT account_id, date_trunc('month', MIN(day)) AS since FROM net GROUP BY account_id) f
              JOIN days d ON d.day >= f.since LEFT JOIN net n ON n.account_id = f.account_id AND n.day = d.day)
SELECT account_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       CAST(SUM(balance) AS DOUBLE) / COUNT(*) AS average_balance, CAST(MIN(balance) AS DECIMAL(28,2)) AS lowest_balance,
       CAST(arg_max(balance, day) AS DECIMAL(28,2)) AS closing_balance,
       CAST(COUNT(*) FILTER (WHERE balance < 0) AS INTEGER) AS days_overdrawn
FROM every_day GROUP BY ALL
"""
