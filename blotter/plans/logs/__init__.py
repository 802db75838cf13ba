"""Jobs that analyze the logs from multiple installations of the batch job."""
