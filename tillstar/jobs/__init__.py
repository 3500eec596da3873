"""Batch jobs that write or update warehouse tables.

Each job takes ``(spark, source, target)`` and returns a DataFrame describing what it wrote.
If no target is given, it uses a new temporary warehouse that lasts until the application ends.
"""
