"""Structured Streaming jobs that incrementally update tables from page captures and rating history."""
