"""Models trained on sales data. All fitting uses Spark aggregations or MLlib."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
