"""Operators for preparing language model training data from a text corpus.

Inputs are DataFrames of documents with an integer ``doc_id`` and a ``text`` column. Row-wise
operators add a single column, replacing any with the same name, and leave the rest unchanged.
Operators that compare documents read only ``doc_id`` and ``text``.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
