"""Writing, verifying and publishing datasets."""
