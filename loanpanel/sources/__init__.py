"""Readers of delivered lines and listings of delivery folders."""
