"""Shared file system operations that Spark's readers and writers do not provide."""
