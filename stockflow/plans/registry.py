"""Query discovery for the CLI."""

import inspect
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stockflow.plans import (
    bronze,
    dimension,
    drills,
    end_to_end,
    feed,
    monitors,
    planning,
    quality,
    retail,
    silver,
    stock,
    trade,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    bronze,
    silver,
    stock,
    dimension,
    trade,
    quality,
    feed,
    monitors,
    retail,
    planning,
    end_to_end,
    drills,
)


def discover_queries() -> dict[str, Query]:
    """Return all functions in the query modules whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_time_kwargs(query: Query, timestamp: datetime) -> dict[str, date]:
    """Build kwargs that pass `timestamp` to the query's first date or datetime parameter."""
    for name, annotation in inspect.get_annotations(query).items():
        if annotation in (date, datetime):
            return {name: timestamp if annotation is datetime else timestamp.date()}
    raise ValueError(f"{query.__name__} is not about a particular time")
