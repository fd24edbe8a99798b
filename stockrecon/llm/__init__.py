"""Operators that prepare large text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Tasks carry the code they run, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
