"""User-facing exceptions for invalid job input or configuration."""


class InputError(ValueError):
    """Raised when a job's input or configuration is invalid."""
