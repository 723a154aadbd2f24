"""Streaming jobs that update tables incrementally as files arrive.

Rows may arrive days late or more than once, and each must be counted exactly once, so no job uses a watermark.
Every job produces the same table as a batch run, regardless of arrival order, batch sizes and restarts.
"""
