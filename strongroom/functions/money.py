"""Direction of money movements.

Direction comes from the transaction type, never from the sign of the amount: a deposit adds
its amount, every other type (including unknown spellings) subtracts it. Types compare exactly,
so ``deposit`` or `` Deposit`` count as outflows of the signed total but not as deposits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The transaction types the reports know, spelled exactly as stored.
DEPOSIT = "Deposit"
OUTFLOW_TYPES = ("Withdrawal", "Transfer")
KNOWN_TYPES = ("Deposit", "Withdrawal", "Transfer", "Fee")


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def signed_amount(txn_type: str | Column = "transaction_type", amount: str | Column = "amount") -> Column:
    """``+amount`` for a deposit and ``-amount`` for anything else, NULL type included."""
    return F.when(_c(txn_type) == DEPOSIT, _c(amount)).otherwise(-_c(amount))


def deposit_amount(txn_type: str | Column = "transaction_type", amount: str | Column = "amount") -> Column:
    """The amount of a deposit, else zero, so sums are 0 rather than NULL."""
    return F.when(_c(txn_type) == DEPOSIT, _c(amount)).otherwise(F.lit(0))


def outflow_amount(txn_type: str | Column = "transaction_type", amount: str | Column = "amount") -> Column:
    """The amount of a withdrawal or transfer, else zero. Fees and unknown types are neither."""
    return F.when(_c(txn_type).isin(*OUTFLOW_TYPES), _c(amount)).otherwise(F.lit(0))
