"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator as functions from DataFrames to DataFrames; ``jobs``
applies them to the tables of a data folder.  Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
