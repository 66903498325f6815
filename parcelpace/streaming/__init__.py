"""Streaming jobs that incrementally update tables as scans arrive."""
