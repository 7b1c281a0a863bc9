"""Exceptions that callers can catch separately from Spark errors."""


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or duplicated in an input table."""


class SourceChanged(ValueError):
    """Raised when a job resumes and its previously ingested input has changed."""


class NothingToTrainOn(ValueError):
    """Raised when the training period contains no usable rows."""
