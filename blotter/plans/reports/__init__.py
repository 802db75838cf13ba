"""Reports on the clean incidents, for dashboards and planning."""
