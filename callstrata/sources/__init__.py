"""Readers and writers for input feeds, CSV directories, stored tables and shared scratch space."""
