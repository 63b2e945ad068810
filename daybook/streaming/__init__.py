"""Streaming jobs that incrementally update output tables.

None uses a watermark, because data can arrive weeks late and must still be counted. Each job
resumes from its checkpoint in the output location and applies each micro-batch exactly once. By
default a job processes the available data and stops; with ``interval`` it keeps running.
"""
