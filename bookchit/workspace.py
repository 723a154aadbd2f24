"""Scratch space in the cluster's shared folder, named by ``spark.checkpoint.dir``.

An intermediate result that is read more than once, or that ends a step of an iteration, is kept there, which cuts
its lineage and outlives any executor. :func:`checkpoint` is the cheaper way. :func:`materialize` writes Parquet, so
that Spark knows the true size of the result and can broadcast it rather than shuffle the ledger to meet it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from bookchit.filesystem import resolve_hadoop_path

_scoped_scratch_folders: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory. It must be configured except in local mode, which falls back to a temporary one."""
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not root:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="bookchit-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. Paths are grouped by Spark application id."""
    return f"{get_shared_root(spark)}/bookchit-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` as a reliable checkpoint in the shared directory."""
    get_shared_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (scratch_folders := _scoped_scratch_folders.get()) is not None:
        scratch_folders.append(
            (
                rows.sparkSession,
                checkpointed_df._jdf.queryExecution()
                .logical()
                .rdd()
                .getCheckpointFile()
                .get(),
            )
        )
    return checkpointed_df


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a :func:`new_folder_path` that is deleted when the current :func:`scratch_scope` exits."""
    path = new_folder_path(spark, purpose)
    if (scratch_folders := _scoped_scratch_folders.get()) is not None:
        scratch_folders.append((spark, path))
    return path


def materialize(
    rows: DataFrame,
    purpose: str,
    partition_by: str | None = None,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Write ``rows`` as Parquet in the shared directory and read them back with ``spark`` (default: their session)."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, purpose)
    (rows.hint("rebalance", partition_by) if partition_by else rows).write.parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint`, and also compute ``aggregates`` over all rows in the same pass."""
    rows, observation = _attach_observation(rows, aggregates)
    return checkpoint(rows), observation.get


def materialize_and_measure(
    rows: DataFrame, purpose: str, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, and also compute ``aggregates`` over all rows in the same pass."""
    rows, observation = _attach_observation(rows, aggregates)
    return materialize(rows, purpose), observation.get


def _attach_observation(
    rows: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        ),
        observation,
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the checkpoints and scratch tables created inside the block.

    Write or collect results inside the block: a DataFrame backed by those files is unusable afterwards. Can also
    decorate a job that returns only data already written to its output.
    """
    scratch_folders: list[tuple[SparkSession, str]] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for spark, folder in scratch_folders:
            file_system, hadoop_path = resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)


def keeps_only_result(iteration: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an iterative operator to checkpoint its result and delete its intermediate scratch data."""

    @wraps(iteration)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(checkpoint, iteration(*args, **kwargs))

    return wrapper
