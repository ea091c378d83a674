"""Structured Streaming jobs. Each takes streaming DataFrames and stores its checkpoint next to its output."""
