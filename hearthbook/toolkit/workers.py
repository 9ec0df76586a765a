"""Serialization support for the few steps that run NumPy on executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
