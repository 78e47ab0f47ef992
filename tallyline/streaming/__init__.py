"""Structured Streaming forms of the counting and scoring jobs.

Sinks are ``foreachBatch`` writers that overwrite one folder per batch id, so
a batch that Spark retries after a failure replaces its own output instead of
adding to it.  State lives in the checkpoint folder of each query; a query
started again on the same checkpoint resumes at the next unread input.
"""
