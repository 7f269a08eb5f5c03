"""Statistical models. Their estimates are always stored separately from the reported facts.

Spark partitions each problem into independent groups of bounded size, such as a lane's months or a
product's partners, and tasks solve them with NumPy. The driver collects only fixed-size aggregates.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
