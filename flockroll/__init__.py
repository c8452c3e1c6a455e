"""Roster reconciliation, reports and workflows for multiple congregations, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python functions that run in tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
