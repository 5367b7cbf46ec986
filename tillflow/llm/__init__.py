"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Unless documented otherwise, operators take DataFrames with ``doc_id`` and ``text`` columns. They
ignore extra columns regardless of name and return an empty result for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need tillflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
