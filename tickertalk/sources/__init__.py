"""Readers and parsers.

`files` and `tables` read raw text along with its source metadata. The other modules parse it into typed rows,
in both batch and streaming jobs, and quarantine malformed records instead of failing.
"""
