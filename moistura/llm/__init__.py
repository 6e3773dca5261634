"""Preparation of text corpora for language-model training.

Task code is shipped with each job, so executors need the third-party
libraries only, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
