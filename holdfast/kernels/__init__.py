"""NumPy kernels that run on executors, one Arrow batch at a time.

They are pickled by value with each task, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
