"""Helpers that run in Python workers, for operations with no built-in Spark function.

They are pickled by value with each task, so executors need NumPy and PyArrow but not this package.
They must therefore not import ``lexitally`` modules from outside this subpackage.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
