"""Whole jobs: each function takes a session and the folder of source tables."""
