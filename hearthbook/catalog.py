"""Discovery of query and job entry points: public functions that take a SparkSession and a data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from hearthbook import jobs, plans, streaming


def get_module_entry_points(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `module` whose first two parameters are `spark` and `data_dir`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the entry points of all modules in `plans`, `jobs` and `streaming`, keyed by name."""
    entry_points = {}
    for package in (plans, jobs, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            entry_points |= get_module_entry_points(import_module(module.name))
    return entry_points
