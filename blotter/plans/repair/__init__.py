"""Repairs for incidents that cleaning would drop or miscount."""
