"""Reusable table operators built from DataFrame operations and built-in expressions."""
