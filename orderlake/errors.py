"""Exceptions caused by input data, as opposed to cluster failures or bugs."""

from collections.abc import Mapping


class DataError(Exception):
    """A job failed because of its input. Retrying will not help until the input is fixed."""


class SourceError(DataError):
    """Records could not be read from a source."""


class UnreadableNumberError(DataError):
    """An amount or count is not numeric or overflows its column type."""


class QualityError(DataError):
    """A build failed data quality checks. ``violations`` maps every check that ran to its violation count."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        failed_checks = "; ".join(
            f"{name} = {count}" for name, count in violations.items() if count
        )
        super().__init__(f"checks with violations: {failed_checks}")
