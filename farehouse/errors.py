"""Non-retryable errors."""

from collections.abc import Iterable


class FarehouseError(Exception):
    """Base class for all Farehouse errors."""


class InvalidRequestError(FarehouseError, ValueError):
    """Raised for an unsupported service, year or table name."""


class InvalidInputError(FarehouseError):
    """Raised when input is missing a declared column or violates a constraint that the jobs rely on."""


class NoFilesError(FarehouseError):
    """Raised when no monthly file in a run could be loaded. ``files`` lists the attempted files and their errors."""

    def __init__(self, message: str, files: Iterable = ()):
        super().__init__(message)
        self.files = list(files)


class TableStateError(FarehouseError):
    """Raised when a table is missing, partially written, or owned by a different type of writer."""
