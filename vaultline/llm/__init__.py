"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface; :mod:`vaultline.llm.queries`
applies them with production parameters to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
