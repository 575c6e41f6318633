"""Readers and writers for input tables, CSV files, image directories and the workspace."""
