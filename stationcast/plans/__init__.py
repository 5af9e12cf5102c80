"""Batch jobs. Each takes input and output locations and writes tables and a report."""
