"""Registry of named queries. Each query takes a Spark session and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spanlake.models import queries as models
from spanlake.plans import queries as plans
from spanlake.reports import queries as reports
from spanlake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, reports, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
