"""All jobs and reports, exposed as ``(spark, data_dir)`` functions that run on a data folder.

The folder contains the input tables declared in ``sources.inputs``. Queries that write tables
use a new folder under ``spark.checkpoint.dir`` and return the data read back from it. Each module
has a companion ``<module>_sql`` with equivalent DuckDB SQL, used by the tests.
"""
