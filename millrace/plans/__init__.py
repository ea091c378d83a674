"""Predefined jobs over the standard tables.

Every job is a function ``job(spark, data_dir, ...)`` that returns a DataFrame. Jobs that write output take
the output directory as an argument, defaulting to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent reference queries in DuckDB SQL. The jobs never run
these queries; the tests use them to verify job results.
"""
