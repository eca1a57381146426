"""Reusable DataFrame operators of the ledger reports."""
