"""Registry of queries that only require a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketloom.incremental import queries as incremental
from marketloom.learning import queries as learning
from marketloom.models import queries as models
from marketloom.plans import queries as plans
from marketloom.quality import queries as quality
from marketloom.reports import queries as reports
from marketloom.study import queries as study

QUERIES: Mapping[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (models, quality, study, reports, learning, plans, incremental)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
