"""Reusable relational operators built from Spark DataFrame primitives."""
