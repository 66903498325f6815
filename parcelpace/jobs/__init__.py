"""Batch jobs that write tables: the daily run, its report, backfills and merges."""
