"""Operators for preparing language-model training text: filters, near-duplicate removal, scoring and mixing."""

import sys

from pyspark import cloudpickle

# What runs inside tasks ships with its code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
