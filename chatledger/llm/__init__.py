"""Operators that prepare text for training language models: extract, filter, deduplicate, mix, score and pack."""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers travel by value, so executors
# need numpy, pandas and pyarrow but no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
