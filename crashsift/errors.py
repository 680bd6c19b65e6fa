"""User-facing exceptions for invalid input."""

from collections.abc import Sequence


class InputError(ValueError):
    """Raised when the input data or a saved model is invalid."""


class MissingColumnsError(InputError):
    """Raised when required columns are missing; ``columns`` lists all of them."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"required columns are absent: {', '.join(columns)}")
        self.columns = list(columns)


class ValidationError(InputError):
    """Raised when ``check`` fails during strict validation."""

    def __init__(self, check: str, failing_rows: int, unexpected_labels: Sequence[str]):
        detail = (
            f"; unexpected labels: {list(unexpected_labels)}"
            if unexpected_labels
            else ""
        )
        super().__init__(f"check {check} failed for {failing_rows} rows{detail}")
        self.check = check
        self.failing_rows = failing_rows
        self.offenders = list(unexpected_labels)


class ModelShapeError(InputError):
    """Raised when a saved model's parameter shapes do not match its features and classes."""


class TooManyRowsError(InputError):
    """Raised when a table that every task must load in full exceeds its row limit."""
