"""Incremental maintenance of the clean tables from delivered results.

Deliveries land as Parquet files in a folder. A Structured Streaming query
reads them in arrival order; each micro-batch is merged into a change-log
table by ``foreachBatch``. Progress and operator state live in the query's
checkpoint folder, so a stopped or failed job resumes where it left off, and
every batch writes only to a folder named by its batch id, so a batch that
runs twice replaces its own output instead of adding to it.
"""
