"""Spark jobs that turn raw police incident exports into clean tables, summaries and analyses."""

__version__ = "0.1.0"
