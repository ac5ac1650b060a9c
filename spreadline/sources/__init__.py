"""Data sources and sinks: archives, keyed tables, topics and shared scratch space."""
