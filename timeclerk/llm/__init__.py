"""Operators that prepare text corpora for language-model training, at cluster scale."""

import sys

from pyspark import cloudpickle

# Task functions travel with their tasks, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
