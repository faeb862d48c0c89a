"""Operators that prepare a text corpus for training a language model.

Operators take DataFrames with ``doc_id`` and ``text`` columns, and each documents how it handles
nulls and duplicate rows. Empty input produces empty output, and extra columns never affect the
result, regardless of their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
