"""Exceptions raised by the jobs."""


class DataQualityError(RuntimeError):
    """Raised when the input violates a data quality rule that must fail the job."""
