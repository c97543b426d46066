"""Structured Streaming versions of the load jobs, which ingest files as they arrive in a folder.

Each function starts a query and returns it. By default, the query processes all available files and
stops; when restarted with the same warehouse, it resumes from its checkpoint. No query uses an
event-time watermark, because runs can arrive more than a year late and must still be included.
"""
