"""Readers and writers for input tables, uploads, synthetic data, exports and stored tables."""
