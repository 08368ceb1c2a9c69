"""Data quality plans for a single people dataset: cleaning and profiling."""
