"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Spark sends this package's functions to the executors by value, so that
# they work on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
