"""Statistical models fitted to the surveys, which take and return DataFrames.

Spark reduces the data to sufficient statistics or passes it to NumPy in batches. Only results of bounded
size, such as coefficients and small square matrices, are collected to the driver.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
