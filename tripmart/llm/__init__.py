"""Operators that prepare text for training language models.

Each module holds one operator over plain DataFrames: conversation rendering,
tokenization, sharding, page text extraction, toxicity and quality scoring,
rule cascades, near-duplicate and line deduplication, and removal of benchmark
text. ``queries`` applies them to a folder of stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run on executors; ship them by value so that
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
