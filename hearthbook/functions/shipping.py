"""Make pandas functions runnable on executors that do not have this package.

Functions given to ``applyInPandas`` are pickled and sent to Python workers.
Registering their module for pickling by value ships the code itself, so a
session works whether or not the library was distributed with ``--py-files``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
