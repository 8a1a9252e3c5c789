"""Operators that prepare text for training language models.

Nothing else in the library imports this package. Functions that run inside
Spark tasks are sent with the task, so executors need no copy of the package.
"""

import sys

from pyspark.cloudpickle.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
