"""Structured Streaming jobs.

Transactions can arrive weeks late and must still be processed, so these jobs set no watermark. Each job can be stopped
at any time: Spark replays the uncommitted micro-batch, and every sink is idempotent.
"""
