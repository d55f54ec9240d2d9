"""Structured Streaming versions of the counting and tagging jobs.

The transformations are the batch ones applied to streaming DataFrames;
state lives in the checkpoint folder, so a stopped job resumes where it
left off.  Sinks write idempotently per micro-batch (a retried batch
rewrites its own output), which makes the results exactly once.
"""
