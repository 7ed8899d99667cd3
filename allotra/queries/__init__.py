"""Predefined queries over a folder of input tables.

Each query takes a SparkSession and the folder, and returns one DataFrame. Queries that write tables
save them to ``output`` (by default a new folder under ``spark.checkpoint.dir``) and return the
written data.
"""
