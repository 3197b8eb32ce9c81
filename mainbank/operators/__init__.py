"""Generic relational operators with no banking-specific logic.

Each operator documents what limits the number of rows per task, so callers can assess the impact of data skew.
"""
