"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text``. Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import clickrank

# Pickle Python worker functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(clickrank)
