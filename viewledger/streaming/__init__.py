"""Streaming jobs that incrementally update stored results from API responses and staged files.

Late data is never dropped. Results depend only on the rows received, not on arrival order,
micro-batch boundaries or restarts.
"""
