"""Runnable jobs over a folder of feed tables, each with the SQL that states its result."""
