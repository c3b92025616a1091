"""Skew-safe PySpark jobs and operators for text, Q&A, diary, point, image, graph and signal data."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
