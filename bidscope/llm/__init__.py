"""Preparing text collections for language-model training: quality, safety, duplicates, packing, search.

Functions that run inside tasks are serialized by value, so executors need only
numpy, pandas, pyarrow and (for the token jobs) tokenizers, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
