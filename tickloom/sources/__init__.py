"""Readers and writers: raw frames, CSV logs, keyed Parquet tables and the feature export."""
