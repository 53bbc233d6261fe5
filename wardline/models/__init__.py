"""Patient models based on admission features: risk, phenotypes, matching and imputation."""
