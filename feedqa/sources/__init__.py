"""Readers: CSV feeds in several layouts, partitioned JDBC tables and SQL over views."""
