"""Batch DataFrame transformations for graphs and item streams."""
