"""Operators that prepare text corpora for training language models.

Functions that run in Python workers travel with their jobs, so the package
has to be installed on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
