"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise:

- An operator preserves all input rows and columns and appends its output columns. An output column
  replaces an input column of the same name.
- A null text is treated as an empty string, and a null `doc_id` sorts last.
- Rows with the same `doc_id` and text are treated as one document and get the same result.
- Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
