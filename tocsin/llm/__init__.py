"""Operators that turn raw documents and embeddings into training data for language models.

Unless documented otherwise, each operator returns one row per input row, including duplicates, so
empty input gives empty output. Input columns are preserved, except that output columns overwrite
any with the same name. No other column names can collide.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
