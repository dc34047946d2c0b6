"""End-to-end jobs: entry points that read from input paths and write or log their results.

An input path points to raw source files or, if it ends in ``.parquet``, a table. Every job
returns its main result as a DataFrame and logs additional results at INFO level.
"""
