"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, an operator preserves all input rows and columns, and an added column replaces any input
column of the same name. A *word* is a sequence of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
