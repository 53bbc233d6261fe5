"""Output sinks for sorted CSV exports and catalog tables."""
