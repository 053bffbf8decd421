"""Composite dataflows: enrichment, the employee merge, the report and the daily job."""
