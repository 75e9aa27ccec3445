"""Array routines that the operators run on each partition in Python workers.

They are pickled by value with the task, so this package need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
