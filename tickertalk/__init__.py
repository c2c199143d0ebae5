"""PySpark jobs for analyzing social media activity alongside market prices."""

__version__ = "0.1.0"
