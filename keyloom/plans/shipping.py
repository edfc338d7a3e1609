"""Serialization of the library's Python code for executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions and classes by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
