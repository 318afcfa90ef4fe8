"""lakeshore: analytics jobs for an e-commerce and media estate, written for Spark.

The package is organised by role:

* ``sources``   readers for the raw tables, landing text lines, CSV/JSON/JDBC/libsvm inputs.
* ``sinks``     writers: partitioned tables, keyed snapshot upserts, message topics.
* ``functions`` column-level helpers (text analysis, time parsing, arrays, user-defined functions).
* ``operators`` DataFrame -> DataFrame building blocks, each usable on batch and, where Spark
                allows, on streaming frames.
* ``streaming`` Structured Streaming runners: checkpointed file streams, per-batch sinks and
                keyed state.
* ``plans``     the named jobs: each reads the tables it needs from a folder and returns the
                result as a DataFrame.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python tasks (grouped and per-partition pandas functions, user
# aggregates) are shipped with the task by value, so executors need not have this package
# installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
