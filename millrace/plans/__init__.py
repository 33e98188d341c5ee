"""End-to-end jobs and named queries.

Each named query takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Jobs named ``run_*`` read raw inputs
from paths and write their outputs.
"""
