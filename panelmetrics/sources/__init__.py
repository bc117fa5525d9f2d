"""Readers for the stored tables and the delivered feed files."""
