"""Product analytics for a habit-tracking app, built on Spark DataFrames.

Sub-packages:

* ``functions``  – column expressions shared by every job (exact ratios, UTC day keys,
  JSON field extraction, date spines).
* ``sources``    – readers for the product tables, landed feed pages and snapshots,
  each with an explicit schema, plus row sealing with AES-256-GCM.
* ``operators``  – DataFrame -> DataFrame metric operators (activation, retention,
  stickiness, distributions, feed roll-ups, dashboard report tables).
* ``plans``      – jobs that read tables from a location and run an operator, plus the
  snapshot refresh and publishing jobs.
* ``streaming``  – Structured Streaming jobs that keep daily tables current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
