"""Shipping the Python functions that run inside Spark tasks.

Arrow-batched functions (``mapInPandas`` and grouped ``applyInPandas``) are
sent to the Python workers by value, so executors need no copy of this
package installed; only numpy, pandas and pyarrow, which Spark's Python
workers already require.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
