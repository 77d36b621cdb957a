"""Named analyses and end-to-end jobs over a folder of lake tables.

Each query is a function ``(spark, tables_dir, ...) -> DataFrame`` that reads the tables it needs from
``tables_dir`` (one Parquet dataset per table, ``{tables_dir}/{name}.parquet``) and returns a lazy result.
"""
