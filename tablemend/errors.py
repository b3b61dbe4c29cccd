"""Exceptions that fail a job because of invalid input data."""


class DataError(ValueError):
    """Raised when the input data cannot be processed."""


class MalformedTimeError(DataError):
    """Raised when a non-null record timestamp is not a valid date and time."""


class MalformedCsvError(DataError):
    """Raised when a CSV file is empty, has a record wider than its header, or has bad quoting."""

    def __init__(self, path: str, reason: str):
        super().__init__(f"refused {path}: {reason}")
        self.path = path
        self.reason = reason
