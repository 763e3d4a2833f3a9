"""Demand planning on Spark.

Order lines are rolled up into daily demand per category; the daily panel feeds
calendar, lag and rolling features, a pooled boosted-tree model, a per-series
trend-plus-seasonality model, a blend of the two, Shapley attributions of the
trees, and inventory policy (safety stock, reorder point, economic order
quantity). Every step is a DataFrame transformation that handles all
categories in one job.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run on executors travel with the job, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
