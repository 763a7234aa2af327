"""Discovery of reports, jobs and models that need only a Spark session and a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabcart import jobs, models, plans

EntryPoint = Callable[[SparkSession, str], DataFrame]


def entry_points() -> dict[str, EntryPoint]:
    """Return the public ``(spark, data_dir)`` functions in plans, jobs and models, by name."""
    registry = {}
    for package in (plans, jobs, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                is_public_api = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_public_api and parameters[:2] == ["spark", "data_dir"]:
                    registry[name] = function
    return registry
