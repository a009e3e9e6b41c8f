"""Readers for CSV deliveries and stored tables."""
