"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and column names and has its own module;
``jobs`` applies them to a folder of tables.  Nothing outside this package
imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
