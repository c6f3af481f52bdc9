"""Readers and writers: the landed tables, the raw CSV zone, Parquet outputs, paged responses."""
