"""Argument validation that runs before any job starts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime


def as_date(value: date | str) -> date:
    """Convert a date, datetime or strict ``yyyy-MM-dd`` string to a date, or raise ValueError."""
    if isinstance(value, date):
        return value.date() if isinstance(value, datetime) else value
    if not isinstance(value, str) or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value
    ):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {value!r}")
    return date.fromisoformat(value)


def require_choice(name: str, value: str, choices: Sequence[str]) -> None:
    """Raise ValueError if the value is not one of ``choices``."""
    if value not in choices:
        raise ValueError(f"unknown {name} {value!r}; choose from {', '.join(choices)}")


def require_count(name: str, value: int, least: int = 1) -> None:
    """Raise ValueError unless the value is an integer greater than or equal to ``least``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < least:
        raise ValueError(
            f"{name} must be a whole number of at least {least}, got {value!r}"
        )
