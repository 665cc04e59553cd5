"""Whole jobs: read the raw tables from a folder, run operators, write results."""
