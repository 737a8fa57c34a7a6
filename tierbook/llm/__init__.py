"""Operators that prepare text corpora for language-model training.

Steps that run in Python workers travel with their code, so executors need
numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
