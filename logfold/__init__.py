"""Batch and streaming analytics on keyed record logs and the tables derived from them."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
