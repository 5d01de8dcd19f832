"""Readers for portal listings, landed files and ledger CSV extracts."""
