"""Operators that prepare text, vectors and URLs for training language models."""

import sys

from pyspark import cloudpickle

# Workers receive the functions of this subpackage by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
