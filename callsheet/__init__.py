"""Spark jobs that validate, clean, publish and analyse a daily export of film industry people."""

__version__ = "0.1.0"
