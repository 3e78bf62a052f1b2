"""Exceptions for expected job failures."""


class JobError(Exception):
    """A job cannot continue with the given input or configuration."""


class MissingInputError(JobError):
    """A required file is missing from the landing folder."""


class LoadError(JobError):
    """A load was rejected or failed. The target's existing rows are preserved."""


class ReportError(JobError):
    """The staging tables lack the join key, columns or rows required for a report."""
