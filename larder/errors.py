"""Exception hierarchy for the library."""

from __future__ import annotations

from typing import Any


class LarderError(Exception):
    """Base exception. ``details`` holds JSON-serializable context for the run report."""

    def __init__(self, message: str, **details: Any) -> None:
        super().__init__(message)
        self.details = details

    def describe(self) -> dict[str, Any]:
        return {"error": type(self).__name__, "message": str(self), **self.details}


class SchemaError(LarderError, ValueError):
    """An input is missing a table or column, or has a duplicate or reserved column name."""


class MissingTable(LarderError):
    """The requested table, version or release has never been published."""


class PartialPublishError(LarderError):
    """A write failed partway through publishing a layer. The whole stage must be rerun."""


class DataQualityError(LarderError):
    """The data is invalid, so retrying with the same input will not help."""


class SourcesNotReady(DataQualityError):
    """A source file is missing or has the wrong header. Nothing was loaded."""


class MalformedSourceError(DataQualityError):
    """A source file has a line that does not match its schema."""


class QualityGateError(DataQualityError):
    """At least one dataset failed the quality gate. Silver is unchanged."""


class ChecksFailedError(DataQualityError):
    """One or more blocking checks failed."""
