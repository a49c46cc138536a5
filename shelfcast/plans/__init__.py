"""Named queries, by subject. Each takes a SparkSession and a data directory and returns a DataFrame.

If a query's job writes outputs, the query runs it in a scratch directory and returns the written
data. Call the job directly to persist the outputs.

Queries with an exactly defined result have a reference implementation in an adjacent `.sql` file,
written in plain DuckDB SQL for clarity rather than speed. The tests compare the query against it.
"""
