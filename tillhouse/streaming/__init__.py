"""Structured Streaming queries for the loads and monitors.

No query uses a watermark: invoices must be unique across all history, and late-arriving sales still
count. Spark may reprocess a micro-batch after a failure, so every sink here is idempotent.
"""
