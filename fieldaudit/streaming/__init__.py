"""Incremental landing of daily export folders with Structured Streaming.

The reports themselves recompute from a full export; what arrives over time is the exports, so the
streaming part of the library is the landing: each new ``export_date=<day>`` folder is validated and
landed once, with the stream's checkpoint recording which files are done.
"""
