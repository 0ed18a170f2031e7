"""Friendship-graph and business-review analytics on Apache Spark."""
