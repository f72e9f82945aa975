"""Road accident analytics on PySpark: ingestion, cleaning, training, scoring and a live map."""

__version__ = "0.1.0"
