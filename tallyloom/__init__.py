"""tallyloom: word-frequency and commenter-activity counts over issue-tracker message feeds.

Batch backfills and checkpointed Structured Streaming jobs share the same DataFrame
operators, so a live job and a backfill over the same records give the same totals.
"""
