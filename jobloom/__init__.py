"""Spark jobs for a job board: event analytics, posting import, search and recommendation."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
