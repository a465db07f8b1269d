"""Transformation rules for the raw, bronze and silver layers, and the jobs that promote batches between them."""
