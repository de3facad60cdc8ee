"""strongroom: ledger analytics for a retail bank's star-schema warehouse, built on Spark.

The package is organised by role:

* ``functions`` - reusable column expressions (signed money, date keys, hash draws, text
  normalisation, UUID layout).
* ``sources`` - typed readers and writers: landing tables, warehouse tables, snapshots, SQL views.
* ``operators`` - DataFrame-to-DataFrame operators: reports, balances, data-quality rules, key
  assignment, synthetic data, sketches, identity resolution and learned scores.
* ``plans`` - jobs that compose operators into loads and reports, each taking a session and the
  folder holding the landing tables.
* ``streaming`` - Structured Streaming versions of ingest and live reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
