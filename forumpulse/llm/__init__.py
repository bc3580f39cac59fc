"""Prepare language model training data from a raw text corpus: extract, filter, deduplicate, score and pack.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is always processed in full, regardless of length;
- other columns are ignored regardless of name, and operators that return documents pass them through;
- rows with the same id are treated as duplicates of one document;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
