"""barflow: factor research and strategy evaluation on daily price bars, as Spark DataFrame jobs."""

__version__ = "0.1.0"
