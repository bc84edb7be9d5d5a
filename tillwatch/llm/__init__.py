"""Text preprocessing for language model training: scoring, filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
