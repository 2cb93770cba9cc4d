"""Structured Streaming versions of the feed-driven jobs.

Every job reads a folder of Parquet feed files as a stream, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` with writes keyed by the batch id,
so a restarted query that replays its last batch overwrites that batch's output instead of
adding it twice. Deduplication of re-delivered rows uses Spark's keyed state, which a
cluster should back with the RocksDB state store for large key counts.
"""
