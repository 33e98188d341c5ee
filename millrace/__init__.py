"""millrace: batch and streaming log analytics, recommendations, link ranking,
matrix products and ledger reporting, written as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions (tokenising, path labels, time parsing).
* ``sources``   - readers of raw text logs and writers of text/partitioned output.
* ``operators`` - DataFrame -> DataFrame building blocks, one module per domain.
* ``plans``     - end-to-end jobs and named queries over a folder of tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's functions inside task closures, so pandas UDFs and
    # mapInPandas steps work on executors where the package is not installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # older cloudpickle: the package must be installed on executors
    pass
