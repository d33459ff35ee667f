"""Operators that turn a text corpus into training data for language models.

They take a DataFrame with the columns ``doc_id`` (an integer) and ``text``, and share these rules:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be duplicated or null. Reports have one row per input row, and null IDs sort last when an
  operator selects by ID.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
