"""Make this package's kernels available to Python workers.

Grouped stages (``applyInPandas``) ship their function to executors. The
functions and the helpers they call are pickled by value, so executors need
no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_registered = False


def ship_package() -> None:
    """Register the package so grouped-stage functions are pickled by value."""
    global _registered
    if not _registered:
        cloudpickle.register_pickle_by_value(sys.modules["wattcast"])
        _registered = True
