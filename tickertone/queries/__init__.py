"""Predefined queries over a data folder. Each is a function ``(spark, data_dir) -> DataFrame``.

Queries that run a batch or streaming job give it a scratch folder and return its output. The ``*_sql`` modules define
equivalent queries in plain DuckDB SQL, and the tests check that both produce the same results.
"""
