"""Readers and writers: input tables, the message feed, saved models, exports and result tables."""
