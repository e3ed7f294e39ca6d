"""Operators that turn web pages, documents and embeddings into training data for language models.

``queries`` applies each operator to a directory of tables. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
