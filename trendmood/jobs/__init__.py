"""Batch jobs that write models, messages, result tables and quarantined rows."""
