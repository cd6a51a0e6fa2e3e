"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and reads only the columns it needs, so extra columns have no effect, regardless of name.
:mod:`lendlake.llm.queries` applies the operators to the tables in a folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
