"""Jobs over the input tables, grouped by domain.

A job is a function ``(spark, data_dir, ...) -> DataFrame``. Jobs that persist tables or models also take
``out_dir``. Each module has a companion ``*_sql`` module with the DuckDB reference queries used by the tests.
"""
