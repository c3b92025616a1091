"""Shared test helpers, synthetic data and brute-force reference implementations."""
