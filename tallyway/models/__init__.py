"""Model fitting and estimation, implemented as DataFrame transformations.

Spark handles grouping and aggregation. NumPy only processes inputs of bounded size: one site's daily
data, one batch of rows, or a small system of equations.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
