"""Quality analytics for factories on Apache Spark: sensor tables, product photos, models and KPIs."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
