"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its operators share these conventions:

- They take a DataFrame and input column names, and return the DataFrame with result columns added.
  An input column with the same name as a result column is replaced; all others pass through.
- Rows are not dropped or merged unless that is the operator's purpose, so duplicates are preserved,
  and an empty input produces an empty output with the same columns.
- Null text is treated as an empty string. Each text is processed whole, so task memory scales with
  the longest text, never with the table size.
- Some operators scan their input more than once, so it should be materialized. Intermediate results are
  written to the shared checkpoint directory and survive executor loss.
- No operator modifies the caller's session configuration.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
