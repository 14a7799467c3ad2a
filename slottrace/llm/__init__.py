"""Operators that turn a raw crawl into training data for language models.

Each operator has its own module, whose docstring describes its algorithm and edge-case handling.
Operators that add columns overwrite existing columns of the same name and pass the rest through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
