"""Financial distress analytics on Spark: statement ingestion, company scoring, stress testing and monitoring."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
