"""Spark jobs that process stored web pages, messy tables and text, from ingestion to model evaluation."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers that run in Python workers are serialized with their task.
# The package then only has to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
