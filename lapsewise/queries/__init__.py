"""Named queries: functions of ``(spark, data_dir)`` over a directory of standard tables.

Each table is stored as ``<name>.parquet``; the README lists them. Queries that write output use a
scratch directory that lasts for the lifetime of the application. To keep the files, call the job
in ``lapsewise.plans`` or ``lapsewise.streaming`` with your own output directory.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for the tests.
"""
