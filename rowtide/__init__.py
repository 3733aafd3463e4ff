"""Change data capture and click attribution on PySpark."""

__version__ = "0.1.0"
