"""Data quality: rules, audits, row reconciliation across layers, and profiling of data issues."""
