"""Text corpus preprocessing for language model training: cleaning, deduplication, tokenisation and packing.

Operators take a DataFrame with ``doc_id`` (long) and ``text``. Every row is a separate document, including
duplicates. A word is a sequence of characters other than space, tab and the ASCII line breaks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and needn't be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
