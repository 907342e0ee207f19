"""Data sources and sinks: archives, topics, replays and stored tables."""
