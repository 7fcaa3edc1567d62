"""Generic DataFrame operators with no call- or tower-specific logic.

All of them handle data skew, where a single key accounts for a large share of the rows.
"""
