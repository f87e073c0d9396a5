"""Readers and writers for archives, raw lines, input tables and stored tables."""
