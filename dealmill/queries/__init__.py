"""Predefined queries that take a Spark session and a directory of ``NAME.parquet`` source tables.

Except in the ``*_steps`` modules, any ``Sources`` can replace the directory, such as a database and a warehouse.

A query that wraps a job runs it with a temporary output directory under ``spark.checkpoint.dir`` and returns
the output. The ``*_steps`` modules expose individual job steps for tracing a record through the pipeline.

Where a result can be expressed in SQL, the query ``name`` has a DuckDB reference implementation ``NAME_SQL``,
written for clarity rather than scale. The tests compare the two.
"""
