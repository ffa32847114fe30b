"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Ship this package's functions with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
