"""Data sources and sinks: Parquet tables, topic folders, a Kafka broker and log files."""
