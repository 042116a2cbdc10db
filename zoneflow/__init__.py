"""zoneflow: migration, checking and reporting of groundwater-protection zones on Spark.

Pure functions from DataFrames to DataFrames.  ``plans`` holds the end-to-end
jobs, ``operators`` the reusable joins, keys, checks and spatial predicates,
``functions`` the column expressions, ``sources`` the readers and writers, and
``jobs`` the entry points that read a folder of tables and run one job.
"""
