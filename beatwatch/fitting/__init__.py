"""Distributed model fitting for large training sets, using iterative aggregation over cached beat matrices.

Tasks compute partial results with NumPy and Spark sums them; the driver holds only the model parameters. The
functions are pickled by value, so the package doesn't need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
