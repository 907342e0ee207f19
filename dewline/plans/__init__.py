"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the written data.
To choose the output location, call the underlying job or use the command line.
"""
