"""Order-demand analytics and forecasting on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, ``plans`` batch jobs and reports, and ``streaming`` jobs that update tables incrementally.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
