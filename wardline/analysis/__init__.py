"""Epidemiological analyses built on the extracted tables."""
