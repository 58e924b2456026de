"""Data sources: landing folders, file archives and portal tables."""
