"""Plan checks: reports stay in JVM built-ins, never pair rows with a cross product, read only
the columns they use, and never pull a whole large table into one partition."""

from __future__ import annotations

import contextlib
import io

import pytest
from strongroom.plans import reports as jobs
from strongroom.plans.common import Landing


def _reported(report):
    """A report before it is stored as a snapshot, so that its own plan is seen."""
    return lambda spark, root: report(Landing(spark, root))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_salami_alerts_read_two_columns(spark, sf0001):
    plan = _plan(jobs.salami_slicing_alerts_job(spark, sf0001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("account_id" in line and "amount" in line and "txn_seq" not in line for line in read)
