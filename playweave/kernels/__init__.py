"""Dense numeric kernels that run inside Spark tasks, on Arrow batches of bounded size.

These modules are pickled by value with the tasks that use them, so executors need NumPy, pandas
and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
