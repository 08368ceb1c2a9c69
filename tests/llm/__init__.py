"""Tests for the corpus operators. All generated text is synthetic."""
