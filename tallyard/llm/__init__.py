"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise,
operators treat null text as empty, return each input row exactly once with its other columns
unchanged, and overwrite any input column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
