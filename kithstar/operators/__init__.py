"""Reusable DataFrame transformations and analyses."""
