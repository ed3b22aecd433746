"""Job definitions. Each job is a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the input tables. Jobs that write output also take ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``. Each job module has a companion ``_sql`` module
with equivalent DuckDB queries, and the tests compare their results.
"""
