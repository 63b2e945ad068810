"""Batch jobs: which tables are read, which operators run on them and what is written.

A job takes a session and a source and returns its result. Those that depend on the date take
``dates``. Those that write take ``output``, and without it write to a new scratch folder.
"""
