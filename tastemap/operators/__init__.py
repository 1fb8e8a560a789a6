"""Relational building blocks over review DataFrames."""
