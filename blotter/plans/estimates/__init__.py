"""Sketches and samples: estimates of known accuracy for a fraction of the memory or compute."""
