"""Structured Streaming jobs that update a workspace as new files arrive."""
