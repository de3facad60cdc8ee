"""UUID-shaped identities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_ROW_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
"""Options of ``to_json`` that keep microseconds and NULL fields."""


def uuid_layout(hex32: Column) -> Column:
    """Lay 32 lower-case hex characters out as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def uuid_from_columns(*cols: str) -> Column:
    """A repeatable UUID text: the MD5 of the columns' JSON form, laid out as a UUID.

    The JSON form keeps column boundaries and NULLs apart, so different values give different
    digests; equal values give equal UUIDs on every run and partitioning.
    """
    return uuid_layout(F.md5(F.to_json(F.struct(*[F.col(c) for c in cols]), WHOLE_ROW_JSON)))
