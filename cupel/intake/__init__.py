"""Ingestion from the landing folder into the raw layer, and pre-load file checks."""
