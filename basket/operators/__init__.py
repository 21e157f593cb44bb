"""Analyses and feed-processing operators; each is a ``DataFrame -> DataFrame`` function."""
