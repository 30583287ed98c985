"""Warehouse batch jobs: the bronze, silver and gold load, its audits, and the spend reports."""
