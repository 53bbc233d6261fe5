"""Extraction steps, implemented as DataFrame transformations."""
