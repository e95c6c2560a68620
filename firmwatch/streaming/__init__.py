"""Structured Streaming jobs that incrementally update tables from the fetcher and model logs.

Log rows can be duplicated, out of order or days late, and none may be dropped. The jobs therefore use no
watermarks, and every write is an upsert by key, so replaying a micro-batch after a restart is idempotent.
"""
