"""Structured Streaming jobs over the capture store: ingestion, scoring and drift.

Every job reads capture files as a file stream, keeps its progress in a checkpoint
under the shared folder, and writes through exactly-once sinks, so a stopped job
resumes where it left off without losing or repeating lines.
"""
