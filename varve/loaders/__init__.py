"""Loaders that apply a batch to a single table, then validate, publish and log the result."""
