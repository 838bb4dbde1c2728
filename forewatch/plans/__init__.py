"""End-to-end jobs over the standard tables.

Each job takes a SparkSession and the input directory, and returns its result. Jobs that write
tables or reports also take `out_dir`, which defaults to a new directory under the shared one.
The `*_sql` modules hold equivalent SQL queries that the tests use as reference implementations.
"""
