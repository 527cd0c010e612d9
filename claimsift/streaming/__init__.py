"""Structured Streaming jobs. Each one processes all available data and resumes from its checkpoint."""
