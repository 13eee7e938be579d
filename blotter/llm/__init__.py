"""Text-corpus operators for building language-model training data.

Each module holds one operator: duplicate removal at byte, word and document level,
host reputation, tokenising, nearest neighbours, language identification, quality,
toxicity and benchmark leakage. ``queries`` applies them to the corpus tables.

Functions of this package that run inside Spark tasks are shipped by value, so the
executors need numpy and pyarrow but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
