"""Registry of the predefined queries that can run against a lake, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import queries as analytics
from tillhouse.models import queries as models
from tillhouse.plans.shop import Source
from tillhouse.quality import queries as quality

REPORTS: dict[str, Callable[[SparkSession, Source], DataFrame]] = {
    name: query
    for module in (quality, analytics, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
