"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopwatch.plans import (
    items,
    learning,
    loading,
    logins,
    marketing,
    operations,
    orders,
    traffic,
    weblog,
)

_MODULES = (
    loading,
    traffic,
    items,
    weblog,
    marketing,
    logins,
    orders,
    operations,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
