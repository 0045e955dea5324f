"""Structured Streaming jobs: continuous fact ingest, arrival-time revenue, resend dedup,
customer feed merging and start-date window counts.

Every query keeps its progress in a checkpoint folder, so a stopped query resumes where it
left off. Sinks are exactly-once: Parquet file sinks (which log committed files) or
``foreachBatch`` writes keyed by the micro-batch id, which a replayed batch overwrites.
"""
