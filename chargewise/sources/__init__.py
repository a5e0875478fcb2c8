"""Readers and writers for payment tables, request feeds and the ledger."""
