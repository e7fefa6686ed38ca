"""Jobs over the landing tables: each takes ``(spark, root)`` and returns a DataFrame."""
