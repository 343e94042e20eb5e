"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

All operators follow these conventions:

- The ID and text column names are configurable.
- Functions named ``with_...`` return every input row, including duplicates, with the results added as columns.
  An input column with the same name as a result column is overwritten; all others pass through unchanged.
- Texts are processed in full regardless of length, and empty input gives an empty result with the usual schema.
- Intermediate results are written to ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the package itself.
# Code that runs on executors must therefore not reference the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
