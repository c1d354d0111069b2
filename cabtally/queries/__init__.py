"""Self-contained entry points of the form ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains ``trips.parquet`` and, where needed, the ``trip_feed``, ``trip_archive``,
``zones`` and ``trip_codes`` Parquet datasets. A query that needs stored tables builds them in its
own scratch warehouse, so queries can run independently and in any order.
"""
