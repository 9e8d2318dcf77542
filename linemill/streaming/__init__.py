"""Structured Streaming jobs that incrementally update tables as files arrive.

Records can arrive months late and must still be processed, so a watermark could never evict state.
Unbounded state is therefore stored in Parquet tables rather than in the executors' state stores.
Each table commits its latest batch ID atomically with that batch's rows, which makes writes
idempotent when a batch is retried after a restart.
"""
