"""Ready-to-run queries: each takes a SparkSession and a data directory and returns a DataFrame.

A query sets the parameters of one job and runs it on the directory's tables. Jobs that write output
use new directories; see ``outputs``. Where a query can be expressed in SQL, a DuckDB statement of
the same name is stored alongside it as an independent check.
"""
