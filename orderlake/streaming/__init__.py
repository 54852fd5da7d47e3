"""Structured Streaming sources, sinks and jobs over the bronze table and the topic."""
