"""Incremental table maintenance for new, updated, duplicate and late-arriving rows."""
