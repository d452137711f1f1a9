"""Structured Streaming jobs that incrementally update checks, views and alerts as data arrives."""
