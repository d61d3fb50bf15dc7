"""Road accident ETL, warehousing, streaming and analytics on Apache Spark."""

__version__ = "0.1.0"
