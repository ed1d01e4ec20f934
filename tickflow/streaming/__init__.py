"""Structured Streaming jobs: enrichment, sinks, live panels and snapshots.

Every query is checkpointed; file sinks commit per micro-batch, and
``foreachBatch`` writers overwrite by batch id, so a replayed batch never
duplicates output.
"""
