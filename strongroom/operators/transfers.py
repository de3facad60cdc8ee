"""Following money between accounts: outgoing transfers and the deposits they became."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.dates import clock_micros
from strongroom.operators.balances import earliest_copies
from strongroom.session import staged

_ROW = ("id", "account_id", "amount", "at")


def _best_partners(rows: DataFrame, others: DataFrame, max_gap: int, later: bool) -> DataFrame:
    """The ids of rows with a partner among ``others``, each with its best one.

    Partners have the same amount, another account and lie at most ``max_gap`` later (or earlier).
    The best one is nearest in time, then has the smallest id. Time is cut into blocks of
    ``max_gap``, so partners lie in a row's own block or the next, and every block of an amount is
    looked through alone, from its end: each row sees the others that it has yet to meet. If the
    nearest one has the row's own account, the first one beyond that account's run counts.
    """
    place = F.col("at") if later else -F.col("at")
    block = F.floor(F.col("place") / max_gap)
    asking = rows.select(*_ROW, place.alias("place"), F.lit(True).alias("asks")).withColumn("block", block)
    asked = others.select(*_ROW, place.alias("place"), F.lit(False).alias("asks")).withColumn("block", F.explode(F.array(block, block - 1)))
    line = Window.partitionBy("amount", "block").orderBy(F.desc("place"), "asks", F.desc("id"))
    met, met_or_own = line.rowsBetween(Window.unboundedPreceding, -1), line.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def nearest(*columns: str):
        return F.last(F.when(~F.col("asks"), F.struct(*columns)), ignorenulls=True).over(met)

    both = asking.unionByName(asked).withColumn("next", nearest("place", "id", "account_id"))
    run_ends = ~F.col("asks") & (F.col("next.account_id") != F.col("account_id"))
    both = both.withColumn("beyond", F.last(F.when(run_ends, F.col("next")), ignorenulls=True).over(met_or_own))
    both = both.withColumn("next", nearest("place", "id", "account_id", "beyond"))
    best = F.when(F.col("next.account_id") != F.col("account_id"), F.struct("next.place", "next.id", "next.account_id")).otherwise(F.col("next.beyond"))
    return both.withColumn("best", best).where(F.col("asks") & (F.col("best.place") - F.col("place") <= max_gap)).select(
        "id", F.col("best.id").alias("partner"))


def match_transfers(feed: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Pairs every outgoing transfer with the deposit that it most likely became.

    A deposit fits when it has the transfer's amount, another account and comes at the same time or
    up to ``max_gap_hours`` later. Fitting pairs are taken in order of the time between both, then of
    the transfer's time and of both ids, as long as neither has been taken. First copies of
    transactions count, if they have an account, a time and an amount above zero.

    Two that are each other's best partner come before every other pair of theirs, so all such
    pairs are taken at once, and then again among the rest until no two fit.
    """
    max_gap = max_gap_hours * 3_600_000_000
    rows = earliest_copies(feed).where("transaction_type IN ('Transfer', 'Deposit') AND account_id IS NOT NULL "
                                       "AND execution_timestamp IS NOT NULL AND amount > 0").select(
        F.col("transaction_id").alias("id"), "account_id", "amount", clock_micros("execution_timestamp").alias("at"), "execution_timestamp",
        (F.col("transaction_type") == "Transfer").alias("is_transfer"))
    rows = open_rows = staged(rows, "transfer-rows")
    pairs = []
    while True:
        transfers, deposits = open_rows.where("is_transfer"), open_rows.where("NOT is_transfer")
        best = staged(_best_partners(transfers, deposits, max_gap, True).withColumn("is_transfer", F.lit(True)).unionByName(
            _best_partners(deposits, transfers, max_gap, False).withColumn("is_transfer", F.lit(False))), "transfer-partners")
        mutual = staged(best.where("is_transfer").select(F.col("id").alias("transfer_id"), F.col("partner").alias("deposit_id")).join(
            best.where("NOT is_transfer").select(F.col("partner").alias("transfer_id"), F.col("id").alias("deposit_id")),
            ["transfer_id", "deposit_id"]), "transfer-pairs")
        pairs.append(mutual)
        if mutual.isEmpty():
            break
        taken = mutual.select(F.explode(F.array("transfer_id", "deposit_id")).alias("id"))
        open_rows = staged(open_rows.join(best.select("id"), "id", "left_semi").join(taken, "id", "left_anti"), "transfer-rows")
    sides = {name: rows.select(F.col("id").alias(f"{name}_id"), F.col("account_id").alias(f"{name}_account"), "amount",
                               F.col("execution_timestamp").alias(f"{name}_at")) for name in ("transfer", "deposit")}
    return reduce(DataFrame.unionByName, pairs).join(sides["transfer"], "transfer_id").join(sides["deposit"].drop("amount"), "deposit_id").select(
        "transfer_id", "deposit_id", F.col("transfer_account").alias("from_account_id"), F.col("deposit_account").alias("to_account_id"),
        "amount", F.col("transfer_at").alias("transferred_at"), F.col("deposit_at").alias("deposited_at"))
