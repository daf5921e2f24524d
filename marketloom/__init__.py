"""Daily equity data on Spark: returns, model scoring, correlation networks and portfolios."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
