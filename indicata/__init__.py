"""Spark-native analytics for country indicator data and daily post sentiment.

The package joins country tables from several sources, parses numbers out of
prose, fills gaps from group statistics, derives development indices, profiles
distributions and outliers, fits simple regressions, and scores the sentiment
of geotagged posts per country and day, in batch or with Structured Streaming.

Layout:

* ``sources``    readers and writers (Parquet tables, CSV layouts, text logs)
* ``functions``  ``Column -> Column`` expressions (parsing, indices, text)
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``plans``      jobs that compose operators over the source tables
* ``streaming``  incremental and streaming versions of the sentiment jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
