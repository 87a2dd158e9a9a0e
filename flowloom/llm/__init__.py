"""Text corpus preparation for language-model training: extraction, filtering, deduplication and mixing.

Row-wise operators add their columns to every input row, overwriting existing columns with the same
names. Cross-row operators return one row per integer id; see ``frames.identified`` for how null and
duplicate ids are handled. Nothing else in Flowloom imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy, Arrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
