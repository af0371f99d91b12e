"""PySpark feature engineering and mortality risk scoring for intensive-care event tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with each task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
