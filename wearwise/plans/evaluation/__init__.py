"""Metrics for logged scores and the one-time final holdout evaluation."""
