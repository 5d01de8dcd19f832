"""Structured Streaming versions of the ingest monitor and silver build.

Streams read arriving files (polls, ledger rows, landed CSV files), keep
their state in the checkpoint, and write either an exactly-once file sink or
an idempotent per-batch changelog, so a stopped query restarted from its
checkpoint neither loses nor doubles rows.
"""
