"""Readers and writers for files, catalog tables and databases, plus synthetic data generators."""
