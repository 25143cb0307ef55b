"""Half-hourly meter readings, contracts and prices as Spark DataFrame jobs.

The package is organised by role:

* ``functions``  – column expressions (local calendar, kWh derivation, codes).
* ``sources``    – table reads with declared schemas and payload parsing.
* ``operators``  – DataFrame -> DataFrame building blocks (deduplication,
  interval and as-of joins, billing arithmetic, forecasts, audits, storage).
* ``plans``      – one public function per report or job, taking
  ``(spark, data_dir, **params)`` and returning a DataFrame.
* ``streaming``  – Structured Streaming versions of the ingest and upkeep jobs.
"""

__version__ = "0.1.0"
