"""Data quality checks on the raw feeds, for the teams that monitor the source systems."""
