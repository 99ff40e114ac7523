"""Text corpus preparation for language model training: filter, deduplicate, score, mix and pack.

Operators read columns by name: ``doc_id``, ``text``, ``lang`` and ``source`` for documents,
``page_id``, ``url`` and ``html`` for pages, and ``vec_id``, ``embedding`` and ``label`` for
vectors. The ``jobs`` module applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
