"""Named jobs over the catalogue tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and
returns a DataFrame. Where a job's result can be stated in plain SQL, the SQL sits beside
it as a constant named after what it computes; the tests run it in DuckDB and compare.
"""
