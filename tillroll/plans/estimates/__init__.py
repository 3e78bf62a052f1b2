"""Fast approximate queries based on sketches and samples, each with a known error."""
