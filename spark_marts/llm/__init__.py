"""Preparing text corpora for language-model training.

Archives, token lengths, near-duplicates, benchmark leaks, URL and quality
filters, source mixing, language-model scores, article extraction and sharding.
Each module holds one operator over DataFrames; ``jobs`` applies them to the
``documents``, ``pages`` and ``benchmark`` tables of a folder.
"""

import sys

from pyspark import cloudpickle

# The package's functions travel with the tasks that call them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
