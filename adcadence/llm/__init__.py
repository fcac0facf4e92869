"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this package. Its task functions are pickled by value, so
executors need the third-party dependencies but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
