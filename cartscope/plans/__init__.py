"""Named jobs: each reads the shop tables from a folder and returns one DataFrame.

Every job is a function ``(spark, data_dir, **params) -> DataFrame``. Where a
job's result can be stated in plain SQL, the module beside it carries that SQL
as a ``*_SQL`` constant (DuckDB dialect, tables as views under their names),
used to check the Spark plan independently.
"""
