"""Readers for stored tables, CSV exports, district desk deliveries and job logs."""
