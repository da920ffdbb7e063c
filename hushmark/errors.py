"""Exceptions that jobs report to the caller."""


class HushmarkError(Exception):
    """Base class for this package's exceptions."""


class DataError(HushmarkError):
    """The input is missing a required column, split or class, or contains invalid rows."""


class ArtifactError(HushmarkError):
    """A stored model, threshold or table is missing, incomplete or incompatible."""


class GateError(HushmarkError):
    """A quality gate did not pass."""
