"""Job parameter validation, run before any Spark work starts."""

from __future__ import annotations


class SettingsMismatch(ValueError):
    """Raised when saved state or a sketch was created with settings other than those requested."""


class InputChanged(ValueError):
    """Raised when a previously loaded input is resubmitted under the same name with different rows."""


def require_positive(**parameters: int) -> None:
    """Raise ``ValueError`` naming the first parameter that is less than 1."""
    for name, value in parameters.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")


def require_nonempty_range(left: int, right: int) -> None:
    """Raise ``ValueError`` unless ``[left, right]`` contains at least one integer."""
    if left > right:
        raise ValueError(f"left ({left}) must not be above right ({right})")
