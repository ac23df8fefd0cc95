"""Jobs that write tables and move files. All are idempotent unless documented otherwise.

Each job operates on a ``Warehouse`` or a storage location. It has a matching entry point,
``job(spark, data_dir)``, that runs it in a sandbox populated from a data directory and returns the result.
"""
