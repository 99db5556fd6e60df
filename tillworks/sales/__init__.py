"""Transformations of invoice lines."""
