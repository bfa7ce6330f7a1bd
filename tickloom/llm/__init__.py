"""Text corpus preprocessing for language model training: filtering, scoring, deduplication, packing and sharding.

Operators read only the specified ID and text columns, so other columns may have any name. Unless documented
otherwise, each operator returns one row per input row, treats null text as an empty string, and passes null or
duplicate IDs through unchanged.
"""
