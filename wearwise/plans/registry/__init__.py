"""Audits of stored runs, the run registry and the holdout ledger."""
