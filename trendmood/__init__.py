"""Sentiment analytics for trending topics on Apache Spark."""
