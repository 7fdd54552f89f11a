"""Ready-to-run queries. Each takes a SparkSession and a table directory, and returns a DataFrame.

The input directory is never modified. Plans whose jobs write use a scratch warehouse under the
shared checkpoint directory, so they act as dry runs. Each module has a ``*_sql`` counterpart with
equivalent DuckDB queries, which the tests use as the reference.
"""
