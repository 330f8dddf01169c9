"""Text corpus preparation for LLM training: cleaning, deduplication, counting, packing and placement."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
