"""Exceptions for invalid input, as opposed to job or cluster failures."""

from collections.abc import Iterable


class TableNotFoundError(LookupError):
    """Raised when no table exactly matches the requested name."""

    def __init__(self, name: str, existing_tables: Iterable[str]):
        super().__init__(
            f"table {name!r} not found; existing tables: {', '.join(sorted(existing_tables)) or 'none'}"
        )


class UnreadableDateError(ValueError):
    """Raised when a hire's date string cannot be parsed as a timestamp."""


class AmbiguousDeliveryError(ValueError):
    """Raised when a folder has both data files and a table of packed files, so reading one would ignore the other."""
