"""Clean, explore and model end-of-match player statistics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's few task functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
