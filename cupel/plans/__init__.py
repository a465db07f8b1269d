"""Scheduler entry points: pipelines that span several layers in one Spark application."""
