"""Readers: Parquet tables, raw probe reports, delimited text, JDBC and Kafka."""
