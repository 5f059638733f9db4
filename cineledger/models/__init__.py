"""Statistical models fitted on the catalog."""
