"""Structured Streaming jobs built from the batch operators.

Every job here writes through ``foreachBatch`` or a file sink to folders
keyed by the micro-batch id in overwrite mode, or keeps its state in the
query's checkpoint, so a restarted or replayed micro-batch never adds its
output twice.
"""
