"""Operators that turn a crawled document table into language-model training data."""

import sys

from pyspark import cloudpickle

# Ship this package's functions to Python workers by value, so workers need not import it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
