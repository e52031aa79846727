"""Text corpus preprocessing for language model training. The rest of the library does not depend on this package."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only the third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
