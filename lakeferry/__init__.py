"""lakeferry: move partitioned message logs into a data lake with Spark.

A log is a DataFrame of broker records (topic, partition, offset, key, value,
timestamp).  The package reads it by offset range or time, resumes from
committed positions, recovers when old data has expired, audits for lost or
repeated records, lands archives as SequenceFile, text or Parquet under
time-stamped directories, and publishes tables back to a log.  Everything is
expressed with DataFrame operations so that Catalyst and the shuffle service do
the heavy lifting; only control tables with one row per partition are small.
"""

__version__ = "0.1.0"
