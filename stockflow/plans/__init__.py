"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

A query that needs stored tables builds them in its own scratch directory; the inputs are never
modified. Each module has a companion `<module>_sql` with equivalent DuckDB SQL, which the tests
use as the reference for expected results.
"""
