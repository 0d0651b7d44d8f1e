"""Incremental versions of the catalog jobs on Structured Streaming.

Each job keeps its per-key state in Spark's checkpointed state store and
writes every micro-batch's changed keys to a changelog table (one folder per
batch id, overwritten if the batch is replayed, so a restart neither loses
nor doubles rows).  The current result is the latest changelog row per key.
"""
