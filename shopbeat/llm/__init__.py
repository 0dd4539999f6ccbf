"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`shopbeat.llm.jobs` applies them to a folder
of tables. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# functions that run inside tasks travel with their code, so executors need no copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
