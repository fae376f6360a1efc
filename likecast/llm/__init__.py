"""Operators and jobs that turn a document collection into language-model training data."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors inside the job, so a cluster needs no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
