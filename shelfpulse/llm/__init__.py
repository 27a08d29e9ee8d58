"""Text corpus preparation for language model training.

Each operator takes a DataFrame with the columns ``doc_id`` and ``text``, and ``jobs`` applies them
to the tables in a directory. All operators follow these rules:

* null text is treated as an empty string, and text is never truncated;
* columns that an operator does not use are never read, regardless of their names. Reports omit
  them, and functions that return documents pass them through unchanged;
* empty input produces an empty result with the usual schema.

Each operator documents how it handles ties, duplicate rows and null ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
