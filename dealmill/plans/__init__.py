"""Batch jobs. Each reads its sources, composes operators, writes its output and reports on it."""
