"""Operators that prepare text, pages and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Jobs carry these functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
