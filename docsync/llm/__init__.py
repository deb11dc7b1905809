"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers ship with their helpers, so workers need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
