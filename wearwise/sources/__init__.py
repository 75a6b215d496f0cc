"""Readers for input tables and directories, and writers for immutable output."""
