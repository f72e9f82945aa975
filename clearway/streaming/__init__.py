"""Streaming jobs.

Each job has a ``StreamJob`` class that can run indefinitely on any source, and a function that
takes the input directory, streams a stored table through the class and returns the final result.
"""
