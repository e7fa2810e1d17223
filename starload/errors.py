"""Exceptions raised by starload jobs."""


class StarloadError(Exception):
    """Base class for all starload errors."""


class InvalidExtractError(StarloadError):
    """An extract has a null key or conflicting rows for a key, or is unexpectedly empty."""


class ChangedFileError(StarloadError):
    """An order file has the same name as a previously loaded file but different contents."""


class LoadOrderError(StarloadError):
    """A daily load or a load step was started out of order."""


class ForeignTableError(StarloadError):
    """A write would overwrite a folder or catalog table that this library did not create."""


class IncompleteTableError(StarloadError):
    """A table was never written, or its last write did not finish."""
