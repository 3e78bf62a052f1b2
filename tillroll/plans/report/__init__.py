"""The order value report, built from landed extracts, from a database or directly from stored rows."""
