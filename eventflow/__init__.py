"""eventflow: event-stream analytics on Spark DataFrames.

Raw log lines and topic messages go in; typed events, windowed counts,
fraud caps, login alerts, running totals and enriched JSON come out. Each
operator is a plain ``DataFrame -> DataFrame`` function that works on batch
tables, and the ``streaming`` package runs the same logic on Structured
Streaming sources.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Python code that runs inside tasks (such as stateful stream
# processors) is shipped with the task by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
