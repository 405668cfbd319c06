"""tallyline: multi-provider sales analytics on Spark.

Batch jobs, Structured Streaming jobs and operational reports over sales
tables, sale event logs and the live sale feed, written as composable
DataFrame functions. See the README for the list of jobs.
"""

__version__ = "0.1.0"
