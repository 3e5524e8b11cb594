"""Warehouse jobs for bike-share data, built on PySpark and plain files."""
