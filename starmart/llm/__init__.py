"""Preparing text corpora for language-model training.

Each module holds one operator over a table of texts together with the job
that runs it on a folder of tables.  Operators take DataFrames and column
names and return DataFrames; unless a docstring says otherwise, a null text
counts as an empty one, other columns do not matter, and an empty table gives
an empty result.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package travel with the job, so that executors need
# no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
