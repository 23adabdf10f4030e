"""Shipping Python worker code to executors without installing the package.

Functions run by ``mapInPandas`` are pickled on the driver.  By default a
function from an importable module is pickled by reference, which fails on
executors where this package is not installed.  Modules registered here are
pickled by value instead, so their worker functions travel with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class ByValue:
    """Holds an object to broadcast whose class comes from a registered module.

    Broadcasts are pickled by reference, whatever is registered here.  Inside
    this holder the object travels by value, and workers read the object itself.
    """

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)
