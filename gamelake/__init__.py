"""Game-economy analytics on Spark.

The event log of a free-to-play card game (gem purchases, card upgrades,
chest openings and trades) is landed in raw tables, typed and deduplicated
into silver tables and rolled up into business marts, report queries and
data-quality audits. Every operator is a function from DataFrames to a
DataFrame, so the same code runs in batch jobs and inside streaming
micro-batches.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (the Avro codec in mapInArrow) is
# shipped with the task by value, so executors need no installed copy of
# this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
