"""Operators that turn documents, web pages and conversations into training data.

Each operator reads only its documented columns, so extra columns never cause name collisions, and
returns an empty result for empty input. Its docstring describes how it handles nulls and duplicate
rows.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
