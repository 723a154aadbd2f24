"""Clean up shuffle files eagerly to limit a multi-step operator's disk usage to that of its largest step."""

from collections.abc import Callable
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
Result = TypeVar("Result")


def frees_shuffles(operator: Callable[..., Result]) -> Callable[..., Result]:
    """Enable shuffle cleanup for an operator that materializes every step to shared storage and never reuses a shuffle.

    Spark then deletes each step's shuffle files when the step finishes, instead of waiting for garbage collection.

    The setting is session-scoped, so it also affects queries started by other threads in the same session while the
    operator runs. Their results are unchanged, but a second action on the same DataFrame recomputes the shuffle. Use
    ``spark.newSession()`` in those threads. A value already set by the caller is never overridden.
    """

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> Result:
        conf = docs.sparkSession.conf
        if conf.get(_SHUFFLE_CLEANUP, None) is not None:
            return operator(docs, *args, **kwargs)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return operator(docs, *args, **kwargs)
        finally:
            conf.unset(_SHUFFLE_CLEANUP)

    return wrapper
