"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

Queries choose the tables and parameters and delegate to the operators and jobs. Any files they write
go to a new folder under ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with
equivalent DuckDB SQL, which the tests use as a reference.
"""
