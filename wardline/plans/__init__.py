"""End-to-end extraction pipelines, from input tables to validated and delivered results."""
