"""Reusable operators: keys, document joins and counts, quality rules, spatial joins."""
