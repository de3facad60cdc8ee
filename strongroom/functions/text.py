"""Text normalisation for matching people across records."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def normalized(c: str | Column) -> Column:
    """Unicode NFC, trimmed, inner blanks collapsed to one space, lower case; NULL stays NULL.

    Spark has no NFC function, so that one step runs as an Arrow-batched pandas function.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(_nfc(c), r"\s+", " ")))
