"""Structured Streaming versions of the ingest and ranking jobs.

Each job reads a landing folder of Parquet files as a file stream, keeps its
progress in a checkpoint folder, and publishes through ``foreachBatch`` into
an epoch log (see ``collocate.streaming.epochs``), so a restarted query
neither loses nor repeats a micro-batch.
"""
