"""Prebuilt jobs for the census, listing, loan and backtest tables.

In each subpackage, the functions in `queries` take a SparkSession and a data directory and return
a DataFrame. The other modules provide the same logic as DataFrame transformations. Queries that
write files accept an optional `output_dir`. `sql` holds independent reference queries in DuckDB
SQL, which the tests use to verify results.
"""
