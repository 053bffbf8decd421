"""Structured Streaming versions of the enrichment, counting and merge jobs.

Sources are folders where landed Parquet files arrive; every query keeps
its progress in a checkpoint folder, so a stopped query restarted from the
same checkpoint neither loses nor repeats output.
"""
