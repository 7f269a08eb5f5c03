"""Readers and writers for input tables, the work directory, staging CSV and raw feed formats."""
