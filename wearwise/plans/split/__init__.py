"""Holdouts, folds, and audits of stored partitions and their manifests."""
