"""Operators for preparing language-model training data, and jobs that apply them to whole tables.

Python workers get the functions of this package with each task, so executors
need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
