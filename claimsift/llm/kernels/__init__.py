"""The NumPy and Arrow code that tasks apply to one bounded batch at a time.

This code travels with the tasks, so executors need not have the library installed. For that reason its modules
import only from one another.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
