"""Operators that prepare a text corpus for training a language model.

Operators that take a documents DataFrame read its ``doc_id`` and ``text`` columns and return a
narrow table to join back on ``doc_id``. Other columns are ignored regardless of name. Null text is
treated as an empty string, text is never truncated, and empty input produces no rows.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
