"""The shop's analytics jobs, one package per business area.

Each module defines up to three kinds of function:

* transformations, which take DataFrames, return a DataFrame and contain the business logic;
* entry points, which are named with a verb, read paths, write outputs and are listed in the CLI;
* queries, which take ``(spark, data_dir)`` and compute a result from a directory of all feeds.

Each package's ``plain_sql`` module provides DuckDB reference implementations of its queries. The
tests compare against them; they are not designed to scale.
"""
