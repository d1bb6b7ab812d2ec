"""Operators that prepare a text corpus for training language models.

They take *documents*: a DataFrame with ``doc_id`` and ``text`` columns. Unless documented
otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Each row is processed independently, even if it has a null id or is a duplicate.
- Extra columns pass through, but are overwritten by output columns of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
