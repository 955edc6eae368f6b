"""Operators that turn a text corpus into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text``. Unless its docstring says otherwise:

- It returns one row per input row, so empty input gives empty output and duplicates are preserved.
  Other columns pass through, except that output columns replace input columns of the same name.
- Null text is treated as empty, and text is never truncated, regardless of length.
- ``doc_id`` may be null or duplicated. Rows are identified by the combination of id and text.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
