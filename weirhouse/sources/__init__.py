"""Message sources: Kafka, Parquet directories, and archives replayed as streams."""
