"""Helpers for timezone-naive timestamps, which are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def existed_before(
    cutoff: date | datetime, timestamp_col: str = "created_at"
) -> Column:
    """Check whether a row existed before ``cutoff``. Rows with a null timestamp always match."""
    return col(timestamp_col).isNull() | (
        col(timestamp_col) < timestamp_ntz_literal(cutoff)
    )


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
