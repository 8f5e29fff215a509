"""Streaming queries that update results incrementally as telemetry arrives.

Each stream writes its result and checkpoint to a store. The result matches a batch run over the same rows:
duplicates are removed, late data is included, and processing is exactly-once across restarts.

A watermark would drop late data, and without one Spark's state would grow without bound, so the queries are stateless.
State is instead persisted in sorted store tables, and each micro-batch reads only the key ranges that it affects.
"""
