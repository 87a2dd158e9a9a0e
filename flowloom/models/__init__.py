"""The three baseline classifiers and their evaluation.

Every fitted model has a ``classify`` method, which adds ``predicted_category`` to a batch or streaming
DataFrame containing the model's input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
