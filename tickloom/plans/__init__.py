"""Batch jobs that combine sources, operators and tables. Each job is safe to rerun after an interruption."""
