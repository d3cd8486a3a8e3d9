"""Event-time analytics and change-data replication on Spark.

The library turns raw sensor line feeds into typed readings, aggregates them in
tumbling event-time windows under a global watermark, sets late rows aside,
routes rows to labelled outputs, raises per-sensor timer alerts, finds
repeated patterns, and replicates database change feeds into keyed tables.
Every job is a composition of DataFrame operations; the same operators run on
batch tables and, where noted, on Structured Streaming queries.
"""

import sys

from pyspark import cloudpickle

__all__ = ["session", "sources", "functions", "operators", "plans", "sinks", "streaming"]

# Functions and classes of this package that run in Python workers (pandas
# batches, stateful processors) are shipped by value, so executors need not
# have the package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
