"""Readers and writers: review tables, raw CSV review dumps, ETL outputs."""
