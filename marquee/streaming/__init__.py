"""Structured Streaming jobs: ingesting landings as they arrive and keeping rankings current."""
