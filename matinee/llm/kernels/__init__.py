"""NumPy kernels that run inside Spark tasks on size-bounded slices of rows.

These modules are pickled by value with the tasks that use them, so within the project they import only each
other and :mod:`matinee.kernels`, and the data broadcast to them contains only built-in types and arrays.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
