"""Reusable column expressions (exact rounding, rates, flags, parsing)."""
