"""Movie recommendation analytics on Spark: ingest ratings, train, recommend and validate."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy helpers used in tasks are serialized with them and the package
# does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
