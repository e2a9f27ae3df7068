"""Operators that prepare a text corpus for language-model training. Nothing else in the library imports them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need numpy and Arrow but do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
