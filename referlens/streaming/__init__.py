"""Streaming jobs: land arriving exports and workbooks, keep aggregates current."""
