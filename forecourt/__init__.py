"""Forecourt: profile, prepare and price used-car listings with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need NumPy and PyArrow but not this package.
# Referencing a package module in task code serializes the whole module, so import individual names.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
