"""Reusable DataFrame steps: zone lookups, ranking with ties, counts and sequences."""
