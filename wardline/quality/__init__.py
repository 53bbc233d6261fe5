"""Data quality checks for records that a site's extraction would drop or process incorrectly."""
