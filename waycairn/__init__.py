"""Place enrichment and outing planning as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run inside tasks by value, so executors don't need this package installed.
# Helpers must use `from module import name`: referencing one of our modules would serialize the entire module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
