"""Candidate models: feature encoding, training, cross-validation and persistence."""
