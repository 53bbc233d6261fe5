"""Patient-level research extracts from a clinical data warehouse, on Apache Spark."""

__version__ = "0.1.0"
