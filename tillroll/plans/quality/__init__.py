"""Data quality checks that find invalid values in the untyped staging data and measure their impact on the report."""
