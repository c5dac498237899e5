"""Incremental jobs on Structured Streaming.

Each job reads a stream of arriving files or feed rows and hands every micro-batch to
``foreachBatch``.  Progress lives in the query's checkpoint.  Appending jobs write each batch as the
partition named by its batch id, so a batch replayed after a failure overwrites exactly what it
wrote before; the current-vintage job merges with a winner-takes-all rule, so merging a batch
twice changes nothing.  Either way a restart neither skips nor repeats input.
"""
