"""Structured Streaming jobs that keep feed records and delivery totals current.

Every stream runs with a checkpoint folder, so a stopped job resumes from its
last committed batch. Sinks are written per batch id with overwrite, which
makes a replayed batch replace its own earlier attempt instead of adding to it.
"""
