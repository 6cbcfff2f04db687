"""Video-channel analytics on Spark: landed API responses to staged files, tables and reports."""

__version__ = "0.1.0"
