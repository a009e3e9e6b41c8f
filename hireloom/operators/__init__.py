"""Reusable, skew-tolerant DataFrame transformations."""
