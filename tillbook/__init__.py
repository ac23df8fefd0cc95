"""PySpark ingestion, validation and reporting for payments from a network of point-of-sale agents."""
