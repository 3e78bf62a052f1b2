"""Breakdowns of the reported order value by time, segment, location and product."""
