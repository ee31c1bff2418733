"""Operators that prepare text corpora for language-model training: de-duplication, filtering, search and packing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so the package is needed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
