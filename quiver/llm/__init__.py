"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Worker-side functions travel with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
