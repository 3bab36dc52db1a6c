"""Text corpus preprocessing for language model training: filtering, deduplication, privacy and packing.

Each module contains one operator or one shared helper. ``queries`` applies each operator to a directory of
tables. Nothing else in ``recoup`` depends on this package.
"""
