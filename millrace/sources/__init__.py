"""Readers and writers for files, catalog tables, relational databases and Kafka topics."""
