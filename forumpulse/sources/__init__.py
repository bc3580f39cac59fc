"""Sources: stored tables, landing folders, Kafka topics and training files."""
