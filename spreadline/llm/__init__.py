"""Prepare text, embeddings and conversations for training language models.

Each operator takes DataFrames and returns a DataFrame; `queries` applies them to archive tables.
Operators read only the columns they reference, so extra input columns cause no conflicts.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
