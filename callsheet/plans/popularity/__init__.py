"""Popularity analysis for a single list: rankings, distributions and tiers."""
