"""Structured Streaming jobs that process files and rows as they arrive.

The batch jobs reload the full history every day, so they never drop late data. To produce the same
results, these jobs use no watermark. Their state should be kept in RocksDB, which ``build_session`` configures.
"""
