"""Named queries. Each takes ``(spark, data_dir)``, reads the tables there and returns a DataFrame.

Queries that write files or tables use a new path under the session's shared directory. To set the
output path, call the job or stream that the query wraps.

Each module's ``<module>_sql.py`` defines equivalent queries in plain DuckDB SQL where possible.
The tests compare the results of the two implementations.
"""
