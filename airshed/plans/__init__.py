"""Batch jobs. Each reads raw data or a lake layer, and writes tables and a report."""
