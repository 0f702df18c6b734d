"""End-to-end jobs over a folder of Parquet tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a lazy DataFrame. Where SQL can state the result, a
DuckDB query over the same tables sits beside the job as a module constant
named after what it computes; the tests compare the two.
"""
