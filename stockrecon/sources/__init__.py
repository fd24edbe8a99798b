"""Readers for the ledger tables, the movement stream and the run logs."""
