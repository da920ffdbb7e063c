"""Memoization of frequently used column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import Column

Arguments = ParamSpec("Arguments")
Built = TypeVar("Built")


def built_once(build: Callable[Arguments, Built]) -> Callable[Arguments, Built]:
    """Memoize ``build`` for hashable arguments, such as column names and settings.

    Each expression node takes several JVM calls to build, and streaming queries replan every micro-batch. Unresolved
    expressions are immutable and not bound to a DataFrame or session, so they can be shared. Calls with a Column
    argument bypass the cache because Columns cannot be used as cache keys. Calls with settings whose ``runs_python`` is
    true also bypass it, because Python UDF expressions are bound to one SparkContext.
    """
    cached_build = lru_cache(maxsize=64)(build)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        all_args = (*args, *kwargs.values())
        bypass_cache = any(
            isinstance(value, Column) or getattr(value, "runs_python", False)
            for value in all_args
        )
        return (build if bypass_cache else cached_build)(*args, **kwargs)

    return wrapper
