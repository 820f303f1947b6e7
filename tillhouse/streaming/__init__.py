"""Structured Streaming jobs that update tables incrementally as files arrive.

Late rows are never dropped, so no watermark bounds the streaming state. State is kept on disk in
Spark's RocksDB state store, so each micro-batch looks up only its own keys. The session and order
confirmation jobs also recompute the date partitions that a micro-batch affects. Every micro-batch
can be safely replayed after an interruption at any point.
"""
