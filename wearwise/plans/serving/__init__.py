"""Parsing, validation and scoring of raw prediction requests."""
