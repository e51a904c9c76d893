"""hourcast: hourly crypto price features, ridge forecasts and news tone on Spark.

The package is organised by role:

* ``functions`` - column expressions (symbols, text, labels, UTC time text).
* ``sources`` - readers and writers: landed payload decoders, feed parsing,
  CSV exports, snapshot and log sinks, keyed upserts into partitioned tables.
* ``operators`` - DataFrame -> DataFrame building blocks (merges, bars,
  windows, features, news, sentiment, model fitting and scoring, reports).
* ``plans`` - end-to-end jobs and table-level entry points that take a
  SparkSession and the folder holding the landed tables.
* ``streaming`` - Structured Streaming twins of the hourly jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
