"""Serialization of the library's Python helpers for use on executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so its functions are serialized with the tasks that call them.

    Executors then do not need this library installed. These functions may depend on the standard library,
    installed packages, and other modules registered the same way.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
