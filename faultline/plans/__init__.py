"""Ready-to-run jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables, and returns the
job's result as a DataFrame; jobs with side outputs write them under the
session's shared folder (``spark.checkpoint.dir``).
"""
