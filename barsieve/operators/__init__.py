"""Reusable ``DataFrame -> DataFrame`` transformations, independent of paths and table names."""
