"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dewline.plans import (
    aggregation,
    changelog,
    climate,
    feed_health,
    ingest,
    learning,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            ingest,
            aggregation,
            changelog,
            streams,
            feed_health,
            climate,
            learning,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
