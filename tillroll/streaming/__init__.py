"""Structured Streaming jobs.

Each job takes a stream and a location for its outputs and checkpoint, processes all available
data and returns the stored output. With ``follow=True`` it runs continuously instead.
Calling it again with the same location resumes from the checkpoint.
"""
