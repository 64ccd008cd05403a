"""Composed jobs: the feed, training and validation, extracts and upserts."""
