"""Batch entry points that select a date range, validate inputs, run a plan and write its output."""
