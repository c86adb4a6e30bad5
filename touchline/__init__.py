"""Spark jobs for football match feature engineering, model training and forecast evaluation."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
