"""Shipping worker-side Python code with the tasks.

Functions that run on executors (tree growing and scoring, k-means and SVM
partial sums) are pickled by value, so executors need NumPy, pandas and
PyArrow but not this package on their path.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
