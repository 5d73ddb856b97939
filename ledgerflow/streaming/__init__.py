"""Structured Streaming jobs: the marts maintained as posting and landing files arrive."""
