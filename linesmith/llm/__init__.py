"""Operators for preparing language-model training data, and the reports that run them over tables."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the tasks, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
