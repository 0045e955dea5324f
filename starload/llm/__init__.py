"""Operators that prepare text for language-model training: cleaning, deduplication, mixing, encoding, search."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are shipped by value, so workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
