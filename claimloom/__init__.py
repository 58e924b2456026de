"""Turn daily CSV exports of a medical-billing portal into clean, verified datasets on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
