"""Operators that turn crawled pages and raw documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and needn't be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
