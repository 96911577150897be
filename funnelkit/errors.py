"""Custom exceptions raised by jobs."""


class SchemaMismatchError(ValueError):
    """A declared column is missing from an input or has a different data type."""


class IncompleteTableError(FileNotFoundError):
    """A stored table was never written, or its write did not finish."""


class OutputValidationError(RuntimeError):
    """A job's output failed its own validation checks."""


class SnapshotExpiredError(LookupError):
    """The requested snapshot is not among the table's retained snapshots."""


class UnreadableExportError(ValueError):
    """A required workbook export cannot be read."""
