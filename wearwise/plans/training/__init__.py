"""Training, comparison and selection of candidate models."""
