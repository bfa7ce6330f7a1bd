"""Structured Streaming jobs that keep the tables, features and scores up to date."""
