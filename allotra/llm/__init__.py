"""Corpus preprocessing for language model training. Not imported by the rest of the library.

The operators share these conventions:

- Document tables have an integer ``doc_id`` and a ``text`` column; page tables have
  ``page_id``, ``url`` and ``html``. All of these columns are nullable.
- Rows with the same ID and text are duplicates of one document and get the same result.
- Operators that add columns preserve all input columns. On a name collision, the input column is
  renamed to ``orig_<name>``.
- Empty input produces an empty table with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
