"""Cupel is a Spark pipeline that turns fraud-scored transactions in landing CSVs into audited tables and reports."""

__version__ = "0.2.0"
