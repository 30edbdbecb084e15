"""Tiercast: profile tables, train and compare classifiers, and score new rows on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run on executors by value, so this package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
