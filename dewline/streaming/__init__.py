"""Structured Streaming jobs. Each resumes from the checkpoints in its output directory."""
