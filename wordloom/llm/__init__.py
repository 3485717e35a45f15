"""Operators that prepare text collections for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables. Nothing outside this package imports it.

Functions that run in Python workers travel there by value, so executors need
numpy, pyarrow and the other libraries, but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
