"""Errors that callers are expected to handle."""

from __future__ import annotations

from collections.abc import Mapping


class WriteRefused(Exception):
    """The data failed validation and was not committed. The target is unchanged."""


class SchemaMismatchError(WriteRefused):
    """The input columns do not match the target schema."""


class TypeConversionError(WriteRefused):
    """Values cannot be cast to the target column type."""

    def __init__(self, column: str, invalid_rows: int):
        super().__init__(
            f"{invalid_rows} row(s) hold a value of the wrong type, as in '{column}'"
        )
        self.column = column
        self.unfit_rows = invalid_rows


class RuleViolationError(WriteRefused):
    """Rows violate a check constraint or a mandatory data quality rule."""

    def __init__(self, checked_rows: int, violations: Mapping[str, int]):
        summary = ", ".join(f"{name} ({count})" for name, count in violations.items())
        super().__init__(f"of {checked_rows} row(s), some break {summary}")
        self.checked_rows = checked_rows
        self.violations = dict(violations)


class RunAbortedError(RuntimeError):
    """A run was intentionally aborted after writing data but before committing it."""


class VersionNotFound(LookupError):
    """The requested version does not exist, or the table has no versions."""


class VersionExpiredError(VersionNotFound):
    """The requested version has expired and its data is no longer retained."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed, and the write can be retried."""
