"""Intermediate results and output tables on the shared file system."""
