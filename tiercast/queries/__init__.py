"""Predefined jobs over a directory of tables, each a function ``(spark, sf_dir) -> DataFrame``.

``sf_dir`` contains one ``<table>.parquet`` per table. Jobs write their output to a new directory under the session's
``spark.checkpoint.dir``; call the functions in ``tiercast.plans`` and ``tiercast.streaming`` to choose the paths.
The ``*_sql`` modules define equivalent DuckDB reference queries, which the tests compare with the Spark results.
"""
