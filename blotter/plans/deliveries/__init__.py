"""Jobs for the small, irregular CSV files that district desks send in."""
