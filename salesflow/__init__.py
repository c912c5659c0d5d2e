"""salesflow: daily sales ingestion and film-rental analytics on Apache Spark.

Sub-packages:

* ``sources``   - readers: warehouse tables, the paged sales API, JSON file trees.
* ``functions`` - column expressions: JSON record checks, UTC calendar helpers,
  path lineage and text normalisation.
* ``operators`` - reusable DataFrame operators (extraction verdicts, record
  conformance, sinks, skew-safe top-k and ordering, sketches, graphs, models).
* ``plans``     - the named jobs and reports built from the operators.
* ``streaming`` - Structured Streaming jobs over the response log and rental tables.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Python workers need not have this package installed: functions defined
    # here (pandas UDFs, grouped-map functions, data source readers) are
    # pickled by value and shipped with each job.
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:
    pass
