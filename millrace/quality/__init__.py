"""Data tests, metric checks, profiling and result storage."""
