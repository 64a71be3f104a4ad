"""Exceptions that callers are expected to handle."""


class SmelteryError(Exception):
    """Base class for all exceptions in this module."""


class EmptyInputError(SmelteryError):
    """A write that requires rows received empty input. Nothing was committed."""


class SchemaMismatchError(SmelteryError):
    """The input is missing a table column or has a value incompatible with the column's type."""


class AmbiguousMergeError(SmelteryError):
    """Several source rows match the same target row. Nothing was committed."""


class SourceNotFoundError(SmelteryError):
    """No landed files were found for the source."""


class TableNotFoundError(SmelteryError):
    """No committed table exists at the path."""


class VersionNotFoundError(SmelteryError):
    """The requested table version does not exist."""


class VersionExpiredError(SmelteryError):
    """The version is in the table history, but its data is no longer retained."""


class ConcurrentCommitError(SmelteryError):
    """Another writer committed first. The write can be retried."""


class FolderNotEmptyError(SmelteryError):
    """The output directory already contains data. It was not modified."""


class UpstreamNotReadyError(SmelteryError):
    """An upstream flow has no successful run for the day."""
