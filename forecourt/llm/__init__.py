"""Operators that prepare text, web pages, chats and embeddings as training data.

Each takes DataFrames and returns one. Those that annotate or filter rows keep all other columns;
an input column with the name of a result column is replaced. Nothing else in the library depends
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
