"""Named jobs, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a read-only folder of input tables (see ``DataFolder``). Jobs that write output also
take ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, used to verify the
results independently.
"""
