"""Reusable DataFrame transformations with no phone-specific logic."""
