"""Reusable DataFrame transformations for the models, analyses and dashboard."""
