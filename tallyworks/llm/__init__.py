"""Text corpus preparation for language-model training: filter, deduplicate, mix and encode.

Operators take a DataFrame with ``doc_id`` and ``text``. Other columns are ignored regardless of
name, and operators that filter rows pass them through unchanged. ``jobs`` applies each operator to
a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
