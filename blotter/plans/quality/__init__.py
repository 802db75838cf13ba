"""Data quality audits that locate errors in raw incidents and measure the impact of cleaning."""
