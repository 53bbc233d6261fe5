"""Readers and loaders for the warehouse tables."""
