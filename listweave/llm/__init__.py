"""Prepare text corpora for language model training: extract, filter, deduplicate, tokenize.

Every operator takes a DataFrame and returns it with additional columns. Unless its docstring says
otherwise:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, including duplicates and rows with a null id. Empty
  input produces an empty DataFrame with the same output schema.
- Other columns pass through unchanged. Output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
