"""Built-in queries. Each takes a SparkSession and a ``Dataset`` directory, and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir`` and return the written
data. To choose the output location, call the jobs in ``tickloom.plans`` and ``tickloom.streaming``.
"""
