"""Readers and writers: raw tables, catalog tables, datasets, models and stream sinks."""
