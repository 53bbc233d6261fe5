"""Domain-independent column expressions and DataFrame utilities."""
