"""Operators for preparing language-model training data.

Worker-side functions of this package are shipped to executors by value, so
executors need NumPy, PyArrow and the small libraries a module names, but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
