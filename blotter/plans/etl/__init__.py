"""The batch ETL job from raw export to target and summary tables, and its individual stages."""
