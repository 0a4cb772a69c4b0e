"""Predefined jobs that run on an archive directory, each with the signature ``job(spark, data_dir) -> DataFrame``.

Jobs that write files accept an ``output`` directory, which defaults to a new directory under the session's
``spark.checkpoint.dir``. A job module's companion ``<module>_sql`` defines equivalent DuckDB SQL queries, which the
tests use as a reference.
"""
