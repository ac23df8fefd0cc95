"""Transformations and reports. Nothing in this package modifies a table.

Each module contains DataFrame transformations and, for each report, an entry point
``report(spark, data_dir)`` that runs it on the tables in a data directory.
"""
