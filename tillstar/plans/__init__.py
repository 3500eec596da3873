"""Analytical queries over the sales star schema. None of them modifies a stored table.

A report takes ``(spark, source)``, where the source is a delivery folder, a warehouse folder,
``catalog:<database>`` or a ``Star``, and returns a DataFrame.
"""
