"""Daily price bars on Spark: versioned loads, signals, marts, quality checks and digests."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the numpy helpers used inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
