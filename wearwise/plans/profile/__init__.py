"""Descriptive statistics of the training rows. Nothing here reads the holdout."""
