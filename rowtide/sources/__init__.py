"""Data sources: Parquet tables, Kafka topics, the schema registry and clock streams."""
