"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewledger.queries import (
    activity,
    crawling,
    estimates,
    extraction,
    housekeeping,
    loading,
    performance,
    quality,
    reporting,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    extraction,
    loading,
    reporting,
    upkeep,
    housekeeping,
    crawling,
    quality,
    activity,
    performance,
    estimates,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name, in pipeline order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
