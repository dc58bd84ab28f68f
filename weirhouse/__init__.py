"""Weirhouse: a water and weather data warehouse on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value so this package does not need to be installed on executors.
# They must reference other helpers directly by name; going through a module would serialize the entire module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
