"""Turn social-media posts into labelled datasets and distress classifiers on Spark.

Functions of this package that run inside Python workers (grouped pandas
steps, model scoring) are shipped to executors by value, so a cluster does
not need the package installed next to each executor.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
