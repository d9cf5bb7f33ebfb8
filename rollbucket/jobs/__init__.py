"""Ready-made jobs over a folder of tables, one function per job.

Each job takes a Spark session and the folder holding the tables as
``<folder>/<table>.parquet`` and returns a DataFrame.  Jobs that maintain state
write it under the session's ``spark.checkpoint.dir``.  Some modules also carry
DuckDB SQL that states the same result from the input tables, for testing.
"""
