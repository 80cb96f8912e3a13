"""Structured Streaming jobs that update tables as documents arrive.

Entries can arrive months late and be redelivered at any time, so no job sets a watermark: it would
drop late entries and double-count redelivered ones. Each job takes streaming DataFrames and a folder
for its checkpoint and tables. Restarting a job with the same folder resumes from the checkpoint.
"""
