"""Structured Streaming versions of the batch jobs.

Each function takes a streaming DataFrame and returns a writer, so the caller picks the trigger.
No stream sets a watermark, because rows can arrive days late and must not be dropped.
"""
