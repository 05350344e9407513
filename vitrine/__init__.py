"""Vitrine: retail price tracking on Spark, from captured product pages to price marts."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so that the few Python functions run on executors are serialized with each task.
# Executors then need numpy, pandas and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
