"""Discovery of named queries, which are the public functions of this package's query modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fillbook.plans import (
    audits,
    estimates,
    feeds,
    journaling,
    pages,
    reports,
    steps,
    streams,
    trades,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and the folder containing the stored tables."""
    return {
        name: function
        for module in (
            journaling,
            pages,
            feeds,
            trades,
            reports,
            streams,
            audits,
            estimates,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
