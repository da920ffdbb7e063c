"""Registry of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hushmark.queries import (
    audits,
    corpus,
    curation,
    documents,
    evaluation,
    experiments,
    models,
    moderation,
    monitoring,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    corpus,
    text,
    models,
    evaluation,
    moderation,
    audits,
    curation,
    monitoring,
    experiments,
    documents,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
