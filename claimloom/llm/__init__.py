"""Prepare text for language model training: filtering, deduplication, mixing, formatting and packing.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

* Null text is treated as an empty string, and every text is processed in full.
* A report (one row per input row, with the id and the results) never includes other input columns.
  An operator that returns input rows preserves all their columns, regardless of name.
* Intermediate tables are written to the session's checkpoint directory, so losing an executor only
  requires rerunning its tasks.
"""
