"""Operators that turn raw text into training data for language models.

They take a DataFrame with ``doc_id`` (integer) and ``text`` columns and follow these conventions:

- A document is identified by its id and text. Rows with the same id but different text are separate
  documents, null is a valid id, and exact duplicate rows get identical results.
- Null text is treated as an empty string. Text is never truncated.
- Other columns pass through unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
