"""Operators that prepare text for training language models.

Documents are rows with an integer `doc_id` and a `text`. Every operator accepts nulls, empty DataFrames and duplicate
rows, and documents how it handles them. An input column with the same name as an output column is overwritten or
dropped, never read.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed. These functions and the
# classes they use must therefore not reference any other tillhouse package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
