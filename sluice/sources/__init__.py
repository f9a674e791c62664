"""Edges of the jobs: landed files, message topics and catalog tables."""
