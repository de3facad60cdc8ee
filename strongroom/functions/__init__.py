"""Column expressions shared by the operators. All are Spark built-ins, so they stay inside
whole-stage code generation; the one exception is Unicode normalisation in ``text``."""

from strongroom.functions.money import (
    DEPOSIT,
    KNOWN_TYPES,
    OUTFLOW_TYPES,
    deposit_amount,
    outflow_amount,
    signed_amount,
)
from strongroom.functions.dates import date_key, hour_start
from strongroom.functions.draws import draw, pick, uniform_below
from strongroom.functions.ids import uuid_from_columns

__all__ = [
    "DEPOSIT",
    "KNOWN_TYPES",
    "OUTFLOW_TYPES",
    "date_key",
    "deposit_amount",
    "draw",
    "hour_start",
    "outflow_amount",
    "pick",
    "signed_amount",
    "uniform_below",
    "uuid_from_columns",
]
