"""Preparation of text corpora for language-model training, as Spark jobs over tables of documents.

Functions of this package travel to the executors by value, so they need no installed copy of it there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
