"""Operators that turn a large text corpus into training data for language models.

All operators follow the same conventions. Null text is treated as empty. Unreferenced columns are
passed through, and an added column overwrites any existing column of the same name. Empty input
produces an empty result. Intermediate tables are written under ``spark.checkpoint.dir``, so losing
an executor only requires retrying its running tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
