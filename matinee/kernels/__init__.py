"""NumPy kernels that run inside Spark tasks, one Arrow batch at a time.

These modules are pickled by value with the tasks that use them, so executors need NumPy and PyArrow
but do not need this package installed. They must therefore not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
