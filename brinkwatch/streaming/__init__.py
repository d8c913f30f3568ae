"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Restatements and corrections can arrive months late and must still be applied, so no stream uses a watermark. Each one
uses an aggregation that is insensitive to ordering and duplicates, and upserts the result by key. The stored output is
therefore independent of arrival order and batch size, and replaying a batch after a crash is idempotent.
"""
