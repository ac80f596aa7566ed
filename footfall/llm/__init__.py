"""Operators that prepare a text corpus for training language models.

Each module implements one operator as a DataFrame transformation. :mod:`footfall.llm.queries`
applies them to a source's tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they ship with the tasks and executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
