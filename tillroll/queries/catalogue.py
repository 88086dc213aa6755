"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import (
    etl,
    landed,
    models,
    quality,
    reports,
    risk,
    streams,
    topic,
    warehouse,
)

MODULES = (etl, quality, warehouse, reports, landed, topic, risk, streams, models)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
