"""Jobs that update stored incidents from the change feed or a newer export."""
