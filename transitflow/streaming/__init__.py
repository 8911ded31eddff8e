"""Structured Streaming jobs over landing folders.

Each job reads newly landed files with a declared schema and merges every micro-batch
into warehouse tables inside ``foreachBatch``. Merges are keyed and ordered by fetch
time, so the final tables do not depend on how the input is split into batches, a
replayed batch changes nothing, and a job stopped at any point resumes from its
checkpoint.
"""
