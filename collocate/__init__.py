"""Spark-native collocation mining over yearly n-gram counts.

The package finds the most strongly associated adjacent word pairs of every
language and decade with Dunning's log-likelihood ratio (G²).  Every stage is a
DataFrame-in, DataFrame-out function built from Spark SQL expressions, so the
optimizer can prune columns, push filters into Parquet scans, pre-aggregate
before shuffles and pick join strategies from measured sizes.

Layout:

* ``functions`` – column expressions (tokenizing, decades, the score).
* ``sources``   – readers and writers: count tables, raw count-file records,
  stop lists, documents and the tab-separated stage layout.
* ``operators`` – counting, joins, scoring, ranking, reports and analytics.
* ``plans``     – end-to-end jobs that read a folder of tables.
* ``streaming`` – Structured Streaming versions of the ingest and ranking jobs.
"""

__version__ = "0.1.0"
