"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job takes streaming DataFrames and a folder for its output and checkpoints. When restarted
with the same folder, a job resumes without losing or double-counting rows. By default it
processes all available data and stops; set ``every`` to a trigger interval, such as "1 minute",
to keep it running.

No job sets a watermark, because late data must always be counted. Aggregates over low-cardinality
keys are kept in Spark's state store. Aggregates over unbounded key sets are kept only in their
stored table, so that streaming state does not grow.
"""
