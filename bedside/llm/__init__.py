"""Operators that prepare text corpora for training: filtering, deduplication, mixing, sharding and search.

Each module holds one operator with its own general interface, and one job
of ``(spark, base_dir)`` that applies it to the tables of a folder. Nothing
outside this package imports it.
"""
