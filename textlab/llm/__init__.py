"""Operators that prepare text corpora for training language models.

Tasks receive this package's functions by value, so workers need the installed libraries only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
