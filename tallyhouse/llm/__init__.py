"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. ``queries`` applies each operator to a dataset.
"""

from pyspark import cloudpickle

import tallyhouse

# Pickle tallyhouse by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(tallyhouse)
