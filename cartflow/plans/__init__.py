"""Named jobs.  Each takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` (one ``<name>.parquet`` per table) and returns its result
as a DataFrame.  Jobs that write tables do so under the session's shared
working folder (``spark.checkpoint.dir``) and return what they wrote."""
