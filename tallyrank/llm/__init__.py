"""Operators that prepare text, pages and vectors for training language models.

Tasks that run Python need this package; it is shipped to them by value, so
workers need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
