"""Readers and writers: parquet tables, CSV, catalog SQL, JDBC and seeded synthetic tables."""
