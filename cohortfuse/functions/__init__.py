"""Spark SQL expression builders. They take and return SQL strings, which are cheap to build for wide tables."""
