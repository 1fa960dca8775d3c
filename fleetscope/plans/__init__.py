"""Named end-to-end jobs.

Each job takes a session and the folder holding the input tables (one
Parquet file or folder per table, named after the table) and returns its
result as a DataFrame.  Jobs that store tables write below the session's
``spark.checkpoint.dir`` and return what they stored, read back.
"""
