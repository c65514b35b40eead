"""Preparing text corpora for language-model training: duplicates, scores, filters and mixing.

The package is pickled by value: its functions travel with the tasks that use
them, so executors need numpy and pyarrow but not this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
