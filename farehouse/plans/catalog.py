"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans.loading import queries as loading
from farehouse.plans.models import queries as models
from farehouse.plans.quality import queries as quality
from farehouse.plans.reports import queries as reports
from farehouse.plans.streams import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query_fn
    for module in (loading, quality, reports, streams, models)
    for name, query_fn in vars(module).items()
    if inspect.isfunction(query_fn)
    and query_fn.__module__ == module.__name__
    and not name.startswith("_")
}
