"""Standardizing, matching and clustering the personal records of two parties."""
