"""Cleaning, filtering and tokenizing text corpora for language-model training.

This subpackage uses the library's general helpers, and nothing else in the library depends on it.
"""
