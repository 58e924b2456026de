"""Analytics on the exports, their delivery and their billing data. Each query returns a DataFrame without publishing.

Parameters named ``reports`` expect the result of ``claimloom.sources.reports.inspect_reports``.
"""
