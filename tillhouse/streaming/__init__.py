"""Structured Streaming jobs.

These jobs use no watermarks: stores can be offline for weeks, and late data must never be dropped.
A state store would therefore grow without bound, so per-transaction state is kept in tables, from
which each micro-batch reads only the date partitions it needs.
"""
