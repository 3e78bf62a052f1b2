"""Customer-level analytics: lifetime value, retention and identity resolution."""
