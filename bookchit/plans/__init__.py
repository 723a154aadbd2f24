"""Batch jobs that read inputs, apply operators and produce outputs.

Functions that take ``(spark, data_dir)`` read tables from a data directory and return the result. Those that also
write files take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. The ``run_*``
functions instead take a path for each input, which may be CSV, JSON or Parquet.
"""
