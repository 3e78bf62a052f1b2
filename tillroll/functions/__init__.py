"""Column expressions for parsing raw strings. All use Spark built-in functions, and none fails on malformed input."""
