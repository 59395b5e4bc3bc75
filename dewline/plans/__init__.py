"""Built-in queries over a data directory containing the tables defined in ``dewline.schemas``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``. For those that accept a ``folder``, reusing the same one
overwrites the previous result of a batch query or resumes a streaming query.

Each module has a matching ``_sql`` module with reference SQL implementations for the tests.
"""
