"""Spatial analysis jobs: beats, hot spots, patrol posts, and linked incidents."""
