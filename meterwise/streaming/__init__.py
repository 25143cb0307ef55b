"""Structured Streaming versions of the ingest and upkeep jobs.

Each stream reads landed files with a declared schema, keeps its progress in a
checkpoint (the resume point after a stop), and applies every micro-batch with
``foreachBatch`` as an idempotent upsert, so a replayed batch changes nothing.
Nothing is dropped for lateness: late rows simply win or lose by the key rules.
"""
