"""Job-posting analytics on Spark: ingest search results, label degrees, report demand by location."""

__version__ = "0.1.0"
