"""Structured Streaming jobs over the change feed and the placement history.

Each job stores its tables and Spark checkpoint in one directory. When restarted with the same
directory, it resumes from the checkpoint without data loss or duplicates.
"""
