"""Registry of entry points: functions that take a SparkSession and an input directory and return a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "operators", "quality", "analytics", "models", "streaming")


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"scorebook.{package}.queries") for package in _PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
