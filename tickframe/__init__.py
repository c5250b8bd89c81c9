"""Prepare stock-exchange trade files and forecast prices on Spark.

``sources`` reads and writes files, ``operators`` and ``forecasting`` transform DataFrames,
``jobs`` and ``streaming`` combine them into batch and streaming pipelines, and ``plans`` provides
predefined queries over a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
