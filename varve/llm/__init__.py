"""Operators that prepare a text corpus for training language models.

They take a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise, null text is treated
as empty, null ids are passed through, every input row produces a result, and other columns are ignored.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
