"""Incremental jobs over performance files as they arrive."""
