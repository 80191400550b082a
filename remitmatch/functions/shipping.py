"""Shipping of Python task code to executors.

Functions that run inside Python workers (Pandas UDFs, ``mapInPandas``
callbacks) are serialised with the task. Registering their module for
by-value pickling sends the code itself, so executors need no installed copy
of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
