"""Make this package's code available to Python workers.

Functions run by ``mapInPandas`` are pickled on the driver. When the package is
installed on every executor they are pickled by reference; when it is not (a
notebook or a local checkout), pickling the package's modules by value sends
their code along with the task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package() -> None:
    """Pickle ``kosakata`` modules by value from now on (idempotent)."""
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["kosakata"])
        _done = True
