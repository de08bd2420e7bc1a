"""Preparing text corpora for language-model training.

One module per operator, each a function from a DataFrame of documents to a
DataFrame; ``jobs`` applies them to the ``documents`` table of a data folder.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions with the job, so executors need no installed copy of it.
# Functions that run in tasks are therefore imported by name, never through their module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
