"""Read, inspect and load the raw CSV exports."""
