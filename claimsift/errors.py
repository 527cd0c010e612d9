"""Exceptions that callers can handle."""


class InvalidInputError(ValueError):
    """Raised when a job's input is empty or missing columns, or a setting is out of range."""


class NotFoundError(FileNotFoundError):
    """Raised when a required table, model, baseline or file doesn't exist."""
