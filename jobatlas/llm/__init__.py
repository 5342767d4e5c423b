"""Operators that turn raw pages, documents and conversations into training data for language models.

Nothing else in ``jobatlas`` depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
