"""Deterministic synthetic data at any scale for load tests and test environments, with no subscriber data."""
