"""Structured Streaming jobs over the shop's tables.

Every job reads its source as a file stream in arrival order, keeps its
progress in a checkpoint folder, and writes through ``foreachBatch`` into
folders that belong to one micro-batch.  A replayed batch replaces its own
output, so a restart after a stop neither loses nor doubles rows.
"""
