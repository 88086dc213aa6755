"""Data sources and sinks: input tables, topics, drop folders and output tables."""
