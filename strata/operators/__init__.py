"""Transformations over raw records, clean rows and the response log."""
