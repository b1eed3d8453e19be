"""Operators that prepare text corpora for language model training. The rest of the library does not depend on them.

Most take a DataFrame of documents with an integer ``doc_id`` and a string ``text`` column. ``queries`` applies
them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
