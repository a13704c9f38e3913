"""Prepare a text corpus for training language models: profile, filter, deduplicate, clean and pack it.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. All of them process full
documents, treat null text as empty, return an empty result for empty input and ignore extra columns,
regardless of their names. Each documents how it handles null and duplicate ids.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
