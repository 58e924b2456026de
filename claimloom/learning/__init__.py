"""Machine learning jobs: denial risk scoring, denial type classification, root cause grouping and column matching."""
