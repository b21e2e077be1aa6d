"""End-to-end jobs over a folder of corpus tables.

Every job here takes ``(spark, base)`` where ``base`` is a folder holding the
tables as ``<name>.parquet``; jobs that save tables also take an output folder
(defaulting to a fresh folder below the session's checkpoint folder).
"""
