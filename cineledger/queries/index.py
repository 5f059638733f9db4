"""Registry of queries by name, for the CLI and notebooks."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cineledger.queries import (
    analytics,
    cleaning,
    extraction,
    jobs,
    models,
    reports,
    store,
    streaming,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        jobs,
        extraction,
        cleaning,
        store,
        reports,
        analytics,
        streaming,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
